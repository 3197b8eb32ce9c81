-- uses: own_debt_by_month
SELECT DATE '2024-01-01' AS period, customer_id, bank_debt, card_debt
FROM own_debt_by_month
WHERE month = DATE '2023-12-01'

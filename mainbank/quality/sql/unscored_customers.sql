-- uses: product_holdings, market_debt_totals, own_debt_totals, account_usage, payment_profile, customer_income
WITH seen AS (
    SELECT customer_id, 'market' AS place FROM market_debt_totals
    UNION ALL SELECT customer_id, 'own' FROM own_debt_totals
    UNION ALL SELECT customer_id, 'usage' FROM account_usage
    UNION ALL SELECT customer_id, 'payments' FROM payment_profile
    UNION ALL SELECT customer_id, 'income' FROM customer_income
)
SELECT customer_id, bool_or(place = 'market') AS in_market_debt, bool_or(place = 'own') AS in_own_debt,
       bool_or(place = 'usage') AS in_account_usage, bool_or(place = 'payments') AS in_payments,
       bool_or(place = 'income') AS in_income,
       max(load_date) FILTER (load_date <= DATE '2024-01-31') AS last_listed,
       min(load_date) FILTER (load_date > DATE '2024-01-31') AS next_listed
FROM (FROM seen ANTI JOIN product_holdings USING (customer_id)) LEFT JOIN holdings USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL

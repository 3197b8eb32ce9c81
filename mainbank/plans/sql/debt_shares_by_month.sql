-- uses: market_debt_by_month, own_debt_by_month
SELECT *,
       CASE WHEN market_debt = 0 THEN 0 ELSE least((bank_debt + card_debt)::DOUBLE / market_debt, 1) END AS debt_share
FROM (
    SELECT month, customer_id, coalesce(market_debt, 0) AS market_debt,
           coalesce(bank_debt, 0) AS bank_debt, coalesce(card_debt, 0) AS card_debt
    FROM market_debt_by_month FULL JOIN own_debt_by_month USING (month, customer_id)
    WHERE customer_id IS NOT NULL
)

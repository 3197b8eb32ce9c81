-- uses: market_debt_by_month, own_debt_by_month
SELECT customer_id, month, (bank_debt + card_debt)::DECIMAL(28,2) AS own_debt, market_debt,
       (bank_debt + card_debt - coalesce(market_debt, 0))::DECIMAL(28,2) AS excess,
       CASE WHEN market_debt > 0 THEN 'exceeds_market' WHEN market_debt = 0 THEN 'market_zero'
            ELSE 'missing_in_market' END AS reason
FROM own_debt_by_month LEFT JOIN market_debt_by_month USING (month, customer_id)
WHERE customer_id IS NOT NULL AND day(month) = 1 AND excess > 0

-- uses: latest_panel, share_of_debt
SELECT tier, (row_number() OVER (PARTITION BY tier ORDER BY outside_debt DESC, customer_id))::INTEGER AS position,
       customer_id, outside_debt, debt_share
FROM latest_panel JOIN (
    SELECT *, (market_debt - bank_debt - card_debt)::DECIMAL(28,2) AS outside_debt FROM share_of_debt
) USING (customer_id)
WHERE outside_debt > 0
QUALIFY position <= 100

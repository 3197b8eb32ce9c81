-- uses: window_lines
SELECT channel, month, customer_id, category, sum(amount)::DECIMAL(28,2) AS net_amount, sum(units)::BIGINT AS net_count
FROM window_lines
GROUP BY ALL

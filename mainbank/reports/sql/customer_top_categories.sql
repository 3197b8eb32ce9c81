-- uses: window_lines
SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY net_amount DESC, category))::INTEGER AS position,
       category, net_amount, net_amount::DOUBLE / sum(net_amount) OVER (PARTITION BY customer_id) AS share
FROM (SELECT customer_id, category, sum(amount)::DECIMAL(28,2) AS net_amount FROM window_lines GROUP BY ALL)
WHERE customer_id IS NOT NULL AND category IS NOT NULL AND net_amount > 0
QUALIFY position <= 3

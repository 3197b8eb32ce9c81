-- uses: signed_lines
SELECT customer_id, month, count(DISTINCT category) AS categories,
       sum(amount)::DECIMAL(28,2) AS net_amount, sum(units)::BIGINT AS net_count
FROM signed_lines
GROUP BY ALL

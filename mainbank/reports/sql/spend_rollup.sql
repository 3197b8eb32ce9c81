-- uses: signed_lines
SELECT (3 - bit_count(grouping(month, channel, category)))::INTEGER AS level, month, channel, category,
       sum(amount)::DECIMAL(28,2) AS net_amount, sum(units)::BIGINT AS net_count,
       count(DISTINCT customer_id) AS customers
FROM signed_lines
GROUP BY ROLLUP (month, channel, category)
HAVING count(*) > 0

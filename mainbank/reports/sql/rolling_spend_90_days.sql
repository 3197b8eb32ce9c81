-- uses: signed_lines
SELECT customer_id, day AS txn_date, coalesce(sum(amount) FILTER (l.txn_date = day), 0)::DECIMAL(28,2) AS day_amount,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount_90d, sum(units)::BIGINT AS count_90d,
       count(DISTINCT category) AS categories_90d
FROM (SELECT DISTINCT customer_id, txn_date AS day FROM signed_lines) JOIN signed_lines l USING (customer_id)
WHERE l.txn_date BETWEEN day - 89 AND day
GROUP BY customer_id, day

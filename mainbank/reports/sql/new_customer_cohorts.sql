-- uses: signed_lines
WITH listings AS (
    SELECT DISTINCT customer_id, date_trunc('month', load_date)::DATE AS month, true AS is_listed
    FROM holdings
    WHERE customer_id IS NOT NULL AND load_date IS NOT NULL
), purchases AS (
    SELECT DISTINCT customer_id, month, true AS is_paying FROM signed_lines WHERE units = 1
)
SELECT cohort, month, date_diff('month', cohort, month)::INTEGER AS age_months, count(*) AS cohort_size,
       count(is_listed) AS listed, count(is_paying) AS paying
FROM (SELECT customer_id, min(month) AS cohort FROM listings GROUP BY ALL)
JOIN (SELECT DISTINCT month FROM listings) ON month >= cohort
LEFT JOIN listings USING (customer_id, month)
LEFT JOIN purchases USING (customer_id, month)
GROUP BY ALL

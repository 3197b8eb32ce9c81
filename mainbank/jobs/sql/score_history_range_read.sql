-- uses: customer_score_panel
SELECT customer_id, count(*) AS periods, min(period) AS first_period, max(period) AS last_period,
       min(primacy_score) AS min_score, max(primacy_score) AS max_score, avg(primacy_score) AS mean_score,
       arg_max(tier, period) AS last_tier
FROM customer_score_panel
WHERE period BETWEEN DATE '2023-10-01' AND DATE '2023-12-01'
GROUP BY ALL

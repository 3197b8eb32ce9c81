-- uses: customer_score_panel
SELECT period, coalesce(p.tier, 'ALL') AS tier, count(*) AS customers,
       count(*) / max(count(*)) OVER (PARTITION BY period) AS share, avg(primacy_score) AS mean_score,
       min(primacy_score) AS min_score, max(primacy_score) AS max_score, median(primacy_score) AS median_score
FROM customer_score_panel p
GROUP BY GROUPING SETS ((period, p.tier), (period))

-- uses: customer_score_panel
SELECT *, customers / sum(customers) OVER (PARTITION BY period, from_tier) AS share
FROM (
    SELECT period, coalesce(earlier.tier, 'ABSENT') AS from_tier, coalesce(later.tier, 'ABSENT') AS to_tier,
           count(*) AS customers
    FROM (SELECT (period + INTERVAL 1 MONTH)::DATE AS period, customer_id, tier FROM customer_score_panel) AS earlier
    FULL JOIN customer_score_panel AS later USING (period, customer_id)
    WHERE period BETWEEN DATE '2023-09-01' AND DATE '2024-01-01'
    GROUP BY ALL
)

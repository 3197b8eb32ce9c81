-- uses: customer_score_panel, tiers
WITH months AS (
    SELECT customer_id, period, tier, tier_level,
           period - to_months(row_number() OVER (PARTITION BY customer_id, tier ORDER BY period)) AS run
    FROM customer_score_panel JOIN tiers USING (tier)
), spells AS (
    SELECT customer_id, min(period) AS first_period, max(period) AS last_period, tier, count(*) AS months, tier_level
    FROM months
    GROUP BY customer_id, tier, tier_level, run
)
SELECT s.* EXCLUDE (tier_level), CASE
    WHEN last_period = DATE '2024-01-01' THEN 'open'
    WHEN n.tier IS NULL THEN 'absent'
    WHEN n.tier_level > s.tier_level THEN 'up' ELSE 'down' END AS ended_by
FROM spells s LEFT JOIN months n ON n.customer_id = s.customer_id AND n.period = last_period + INTERVAL 1 MONTH

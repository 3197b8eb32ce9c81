-- uses: latest_panel
SELECT customer_id, tier, primacy_score, greatest(count(*) OVER (PARTITION BY tier) / 50, 1) AS weight
FROM latest_panel
QUALIFY row_number() OVER (PARTITION BY tier ORDER BY sha256('2024-01-01:' || customer_id), customer_id) <= 50

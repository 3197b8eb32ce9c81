-- uses: latest_panel, tiers, products_held
WITH gaps AS (
    SELECT customer_id, tier, round(up_to - primacy_score, 9) AS gap
    FROM latest_panel JOIN tiers USING (tier)
    WHERE tier <> 'MUY ALTA'
), lacking AS (
    SELECT customer_id, CASE
        WHEN product IN ('transit_card', 'savings') THEN 10
        WHEN product IN ('checking', 'sight_account', 'credit_card', 'payroll') THEN 50
        ELSE 20 END AS points, count(*) AS options
    FROM products_held
    WHERE NOT held
    GROUP BY ALL
)
SELECT gaps.*, CASE min(points) WHEN 10 THEN 'minor' WHEN 20 THEN 'secondary' WHEN 50 THEN 'core' END AS lifting_group,
       coalesce(arg_min(options, points), 0)::INTEGER AS options
FROM gaps LEFT JOIN lacking ON lacking.customer_id = gaps.customer_id AND points > gap
GROUP BY gaps.customer_id, tier, gap

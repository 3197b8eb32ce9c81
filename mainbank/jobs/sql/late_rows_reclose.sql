-- uses: scores_by_close
WITH best AS (
    SELECT variant, period, customer_id, max(primacy_score) AS score, arg_max(tier, primacy_score) AS tier
    FROM scores_by_close
    GROUP BY ALL
)
SELECT period, customer_id, early.score AS first_score, early.tier AS first_tier,
       late.score AS final_score, late.tier AS final_tier, early.tier <> late.tier AS tier_changed
FROM best AS early JOIN best AS late USING (period, customer_id)
WHERE early.variant = 'on_the_day' AND late.variant = if(period = DATE '2024-01-01', 'baseline', 'on_the_day')

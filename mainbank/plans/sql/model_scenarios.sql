-- uses: scores_by_close, tiers
WITH latest AS (
    SELECT *, if(spend > income, 0, wallet_share) AS documented_share
    FROM scores_by_close
    WHERE period = DATE '2024-01-01' AND customer_id IS NOT NULL
), best AS (
    SELECT variant AS scenario, customer_id, max(primacy_score) AS primacy_score, max(payments_score) AS payments_score
    FROM latest
    WHERE variant IN ('baseline', 'debt_lag_2', 'window_6')
    GROUP BY ALL
    UNION ALL
    SELECT 'as_documented', customer_id, max(primacy_score + 160 * (documented_share - wallet_share)),
           max(payments_score + 400 * documented_share)
    FROM latest
    WHERE variant = 'baseline'
    GROUP BY customer_id
)
SELECT best.*, tier, tier <> max(tier) FILTER (scenario = 'baseline') OVER (PARTITION BY customer_id) AS tier_changed
FROM best JOIN tiers ON round(primacy_score, 9) > above AND round(primacy_score, 9) <= up_to

-- uses: tier_migration, latest_panel, tiers
WITH RECURSIVE states AS (
    SELECT tier AS state FROM tiers UNION ALL SELECT 'ABSENT'
), observed AS (
    SELECT from_tier, to_tier, sum(customers) / sum(sum(customers)) OVER (PARTITION BY from_tier) AS chance
    FROM tier_migration
    WHERE from_tier <> 'ABSENT'
    GROUP BY from_tier, to_tier
), chances AS (
    SELECT * FROM observed
    UNION ALL
    SELECT state, state, if(state IN (SELECT from_tier FROM observed), 0, 1) FROM states
), outlook AS (
    SELECT 0 AS step, state, (SELECT count(*) FROM latest_panel WHERE tier = state)::DOUBLE AS expected_customers
    FROM states
    UNION ALL
    SELECT step + 1, to_tier, sum(expected_customers * chance)
    FROM outlook JOIN chances ON from_tier = state
    WHERE step < 12
    GROUP BY ALL
)
SELECT * FROM outlook

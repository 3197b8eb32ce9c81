-- uses: latest_panel, joint_account_households, products_held, share_of_debt
WITH scored AS (
    SELECT customer_id, coalesce(household_id, customer_id) AS household_id, primacy_score, tier
    FROM latest_panel LEFT JOIN joint_account_households USING (customer_id)
), combined AS (
    SELECT household_id, (count(DISTINCT product) FILTER (held))::INTEGER AS products
    FROM scored JOIN products_held USING (customer_id)
    GROUP BY ALL
)
SELECT household_id, count(*) AS scored_members, max(primacy_score) AS best_score,
       arg_max(tier, primacy_score) AS best_tier, products,
       if(sum(market_debt) > 0, least(sum(bank_debt + card_debt)::DOUBLE / sum(market_debt), 1), 0) AS debt_share
FROM scored JOIN combined USING (household_id) LEFT JOIN share_of_debt USING (customer_id)
GROUP BY household_id, products

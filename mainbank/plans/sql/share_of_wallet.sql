-- uses: payment_profile, customer_income
SELECT *, CASE WHEN income = 0 THEN 0 ELSE least(spend / income, 1) END AS wallet_share
FROM (
    SELECT DISTINCT customer_id, coalesce(income, 0) AS income, coalesce(spend, 0) AS spend
    FROM payment_profile FULL JOIN customer_income USING (customer_id)
    WHERE customer_id IS NOT NULL
)

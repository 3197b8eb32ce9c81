WITH RECURSIVE holders AS (
    SELECT DISTINCT TRY_CAST(account_no AS DECIMAL(38,9)) AS account, customer_id
    FROM accounts
    WHERE load_date = (SELECT max(load_date) FROM accounts WHERE load_date <= DATE '2024-01-01')
      AND account IS NOT NULL AND customer_id IS NOT NULL
), reachable AS (
    SELECT customer_id, customer_id AS other FROM holders
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable r JOIN holders a ON a.customer_id = r.other JOIN holders b ON b.account = a.account
), placed AS (
    SELECT customer_id, min(other) AS household_id FROM reachable GROUP BY ALL
)
SELECT customer_id, household_id, members, household_accounts
FROM placed JOIN (
    SELECT household_id, count(DISTINCT customer_id) AS members, count(DISTINCT account) AS household_accounts
    FROM placed JOIN holders USING (customer_id)
    GROUP BY ALL
) USING (household_id)

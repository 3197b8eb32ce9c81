-- uses: qualifying_movements
WITH holders AS (
    SELECT DISTINCT TRY_CAST(account_no AS DECIMAL(38,9)) AS account, load_date, customer_id
    FROM accounts
    WHERE customer_id IS NOT NULL AND load_date IS NOT NULL
), dated AS (
    SELECT *, (SELECT max(load_date) FROM holders h WHERE h.account = m.account AND load_date <= txn_date) AS load_date
    FROM qualifying_movements m
    WHERE txn_date IS NOT NULL
)
SELECT customer_id, date_trunc('month', txn_date)::DATE AS month, count(*) AS txn_count,
       sum(amount)::DECIMAL(28,2) AS amount
FROM dated LEFT JOIN holders USING (account, load_date)
GROUP BY ALL

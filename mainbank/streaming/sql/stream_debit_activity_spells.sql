WITH marked AS (
    SELECT *, txn_date - lag(txn_date) OVER (PARTITION BY customer_id ORDER BY txn_date) > 30 AS after_gap
    FROM debit_txns
    WHERE step = 'OK' AND customer_id IS NOT NULL AND txn_date IS NOT NULL
)
SELECT customer_id, min(txn_date) AS first_date, max(txn_date) AS last_date, count(*) AS purchases,
       sum(amount)::DECIMAL(28,2) AS amount
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY customer_id ORDER BY txn_date) AS spell FROM marked)
GROUP BY customer_id, spell

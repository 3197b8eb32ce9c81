-- uses: ledger_rows
WITH first_arrivals AS (
    SELECT ledger, amount, date_trunc('month', txn_date)::DATE AS month, (loaded_at::DATE - txn_date)::INTEGER AS delay,
           loaded_at >= date_trunc('month', txn_date) + INTERVAL '1 month 3 days' AS missed
    FROM ledger_rows
    QUALIFY row_number() OVER (PARTITION BY ledger, txn_id ORDER BY loaded_at) = 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ledger, month ORDER BY delay) AS place,
           count(*) OVER (PARTITION BY ledger, month) AS n
    FROM first_arrivals
    WHERE month IS NOT NULL
)
SELECT ledger, month, count(*) AS txns, min(delay) FILTER (2 * place >= n) AS p50_delay,
       min(delay) FILTER (100 * place >= 99 * n) AS p99_delay, max(delay) AS max_delay,
       count(*) FILTER (missed) AS missed_close,
       coalesce(sum(amount) FILTER (missed), 0)::DECIMAL(28,2) AS missed_amount
FROM ranked
GROUP BY ALL

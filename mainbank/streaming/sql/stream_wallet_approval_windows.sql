SELECT window_start, commerce_code, count(*) AS attempts, count(*) FILTER (response_code = '000') AS approved,
       approved / attempts AS approval_rate, attempts >= 5 AND 4 * approved < 3 * attempts AS alert
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, loaded_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM wallet_txns
    WHERE message_type = '0210'
)
GROUP BY window_start, commerce_code

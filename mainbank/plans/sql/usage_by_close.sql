-- uses: activity_by_close
SELECT variant, period, customer_id, count(*) AS active_months, least(floor(avg(txn_count)), 20) AS account_txns
FROM activity_by_close
GROUP BY ALL

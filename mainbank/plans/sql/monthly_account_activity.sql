-- uses: activity_by_close
SELECT customer_id, month, txn_count, amount
FROM activity_by_close
WHERE variant = 'baseline' AND period = DATE '2024-01-01'

-- uses: usage_by_close
SELECT customer_id, active_months, account_txns
FROM usage_by_close
WHERE variant = 'baseline' AND period = DATE '2024-01-01'
ORDER BY customer_id NULLS FIRST

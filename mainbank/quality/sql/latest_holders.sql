-- uses: holders_by_close
SELECT account, customer_id FROM holders_by_close WHERE variant = 'baseline' AND period = DATE '2024-01-01'

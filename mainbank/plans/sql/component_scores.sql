-- uses: score_history
SELECT DISTINCT customer_id, holdings_score, debt_score, account_score, payments_score
FROM score_history
WHERE period = DATE '2024-01-01' AND customer_id IS NOT NULL

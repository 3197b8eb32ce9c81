-- uses: scores_by_close
SELECT period, customer_id, max(product_points) AS product_points, max(160 * debt_share) AS debt_points,
       max(80 * account_txns_norm) AS account_points, max(160 * wallet_share) AS wallet_points,
       max(80 * payment_txns_norm) AS payment_points, max(160 * categories_norm) AS breadth_points,
       max(s.primacy_score) AS primacy_score, arg_max(tier, s.primacy_score) AS tier
FROM scores_by_close s
WHERE variant = 'baseline' AND customer_id IS NOT NULL
GROUP BY ALL

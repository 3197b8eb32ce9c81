WITH approved AS (SELECT DISTINCT * FROM wallet_txns WHERE response_code = '000')
SELECT r.txn_id, r.loaded_at, r.customer_id, r.message_type,
       p.txn_id AS purchase_txn_id, p.loaded_at AS purchase_loaded_at, p.amount AS purchase_amount
FROM approved r LEFT JOIN approved p
  ON p.message_type = '0210' AND p.txn_id = r.original_txn_id
 AND p.loaded_at BETWEEN r.loaded_at - INTERVAL 720 HOUR AND r.loaded_at + INTERVAL 720 HOUR
WHERE r.message_type IN ('0430', '5210')

SELECT *, min(loaded_at) OVER (PARTITION BY txn_id) AS first_loaded_at
FROM credit_txns
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) = 1

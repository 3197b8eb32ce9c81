SELECT 'account_txns' AS ledger, txn_id, txn_date, amount, loaded_at FROM account_txns
UNION ALL SELECT 'debit_txns', txn_id, txn_date, amount, loaded_at FROM debit_txns
UNION ALL SELECT 'credit_txns', txn_id, txn_date, amount, loaded_at FROM credit_txns
UNION ALL SELECT 'wallet_txns', txn_id, txn_date, amount, loaded_at FROM wallet_txns

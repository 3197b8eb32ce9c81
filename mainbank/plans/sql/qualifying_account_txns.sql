-- uses: qualifying_movements
SELECT txn_id, account_no, txn_date, code::INTEGER AS code, amount FROM qualifying_movements

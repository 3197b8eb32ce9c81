WITH checked AS (
    SELECT 'holdings' AS source, customer_id IS NULL AS no_key, load_date IS NULL AS no_date,
           []::VARCHAR[] AS numbers, t::VARCHAR AS whole_row
    FROM holdings t
    UNION ALL
    SELECT 'accounts', account_no IS NULL OR customer_id IS NULL, load_date IS NULL, [account_no], t::VARCHAR
    FROM accounts t
    UNION ALL
    SELECT 'market_debt', customer_id IS NULL, day(month) IS DISTINCT FROM 1, [], t::VARCHAR FROM market_debt t
    UNION ALL
    SELECT 'own_debt', customer_id IS NULL, day(month) IS DISTINCT FROM 1, [], t::VARCHAR FROM own_debt t
    UNION ALL
    SELECT 'income', customer_id IS NULL, day(month) IS DISTINCT FROM 1, [], t::VARCHAR FROM income t
    UNION ALL
    SELECT 'account_txns', account_no IS NULL, txn_date IS NULL, [account_no, txn_code], t::VARCHAR FROM account_txns t
    UNION ALL
    SELECT 'debit_txns', customer_id IS NULL, txn_date IS NULL, [category_code], t::VARCHAR FROM debit_txns t
    UNION ALL
    SELECT 'credit_txns', customer_id IS NULL, txn_date IS NULL, [merchant_code], t::VARCHAR FROM credit_txns t
    UNION ALL
    SELECT 'wallet_txns', customer_id IS NULL, txn_date IS NULL,
           [if(message_type = '5210', void_amount, NULL)], t::VARCHAR
    FROM wallet_txns t
    UNION ALL
    SELECT 'category_map', category_code IS NULL, false, [], t::VARCHAR FROM category_map t
    UNION ALL
    SELECT 'merchants', category_code IS NULL, false, [], t::VARCHAR FROM merchants t
), sorted_out AS (
    SELECT source, whole_row, CASE
        WHEN no_key THEN 'missing_key'
        WHEN no_date THEN 'bad_date'
        WHEN len([x FOR x IN numbers IF x IS NOT NULL AND TRY_CAST(x AS DECIMAL(38,9)) IS NULL]) > 0 THEN 'bad_number'
        ELSE 'valid' END AS outcome
    FROM checked
)
SELECT source, count(outcome) AS row_count, count(*) FILTER (outcome = 'missing_key') AS missing_key,
       count(*) FILTER (outcome = 'bad_date') AS bad_date, count(*) FILTER (outcome = 'bad_number') AS bad_number,
       count(*) FILTER (outcome = 'valid') AS valid, count(outcome) - count(DISTINCT whole_row) AS repeated_rows
FROM unnest(['holdings', 'accounts', 'market_debt', 'own_debt', 'income', 'account_txns', 'debit_txns', 'credit_txns',
             'wallet_txns', 'category_map', 'merchants']) AS sources(source)
LEFT JOIN sorted_out USING (source)
GROUP BY source

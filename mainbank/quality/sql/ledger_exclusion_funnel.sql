-- uses: classified_movements, latest_holders
SELECT ledger,
       if(txn_date BETWEEN DATE '2023-11-01' AND DATE '2024-01-31', coalesce(failed, 'used'), 'window') AS outcome,
       count(*) AS row_count, sum(amount)::DECIMAL(28,2) AS amount
FROM (
    SELECT 'account_txns' AS ledger, txn_date, amount, CASE
        WHEN reversal IS DISTINCT FROM 'N' THEN 'reversal'
        WHEN (is_usage OR code = 139) IS NOT TRUE THEN 'txn_code'
        WHEN code = 139 AND like_salary IS NOT FALSE THEN 'description'
        WHEN NOT EXISTS (FROM latest_holders h WHERE h.account = m.account) THEN 'owner' END AS failed
    FROM classified_movements m
    UNION ALL
    SELECT 'debit_txns', txn_date, amount, if(step IN ('OK', 'RV'), NULL, 'step') FROM debit_txns
    UNION ALL
    SELECT 'credit_txns', txn_date, amount, CASE
        WHEN list_contains(generate_series(90000001, 90000058), TRY_CAST(merchant_code AS DECIMAL(38,9))) IS NOT FALSE
            THEN 'merchant_code'
        WHEN trim(coalesce(txn_type, ''), E' \t\n\r')
            NOT IN ('COMPRAS', 'ANULACION DE COMPRAS', 'DEVOLUCION DE DINERO', 'ANULACION DEVOLUCION', 'CAMBIO')
            THEN 'txn_type' END
    FROM credit_txns
    UNION ALL
    SELECT 'wallet_txns', txn_date, amount, CASE
        WHEN response_code IS DISTINCT FROM '000' THEN 'response_code'
        WHEN (message_type IN ('0210', '0430', '5210')) IS NOT TRUE THEN 'message_type'
        WHEN (commerce_code SIMILAR TO '00[1-7]') IS NOT TRUE THEN 'commerce_code' END
    FROM wallet_txns
)
GROUP BY ALL

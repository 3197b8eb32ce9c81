-- The payment lines of the three channels, with their load time.
-- uses: override_codes
WITH card_lines AS (
    SELECT 'debit' AS channel, txn_id, customer_id, txn_date, loaded_at, category, amount,
           if(step = 'RV', -1, 1) AS units, TRY_CAST(d.category_code AS DECIMAL(38,9)) AS code
    FROM debit_txns d LEFT JOIN category_map m ON trim(d.category_code, E' \t\n\r') = m.category_code::VARCHAR
    WHERE step IN ('OK', 'RV')
    UNION ALL
    SELECT 'credit', txn_id, customer_id, txn_date, loaded_at, category, amount, if(sign = '-', -1, 1), category_code
    FROM credit_txns LEFT JOIN category_map USING (category_code)
    WHERE TRY_CAST(merchant_code AS DECIMAL(38,9)) NOT IN (SELECT * FROM generate_series(90000001, 90000058))
      AND trim(txn_type, E' \t\n\r')
          IN ('COMPRAS', 'ANULACION DE COMPRAS', 'DEVOLUCION DE DINERO', 'ANULACION DEVOLUCION', 'CAMBIO')
), unsigned_lines AS (
    SELECT channel, txn_id, customer_id, txn_date, loaded_at,
           if(code IN (FROM override_codes), 'MEJORAMIENTO HOGAR', category) AS category, amount, units
    FROM card_lines
    UNION ALL
    SELECT 'wallet', txn_id, customer_id, txn_date, loaded_at, coalesce(category, 'OTROS'),
           if(message_type = '5210', TRY_CAST(void_amount AS DECIMAL(18,2)), amount), if(message_type = '0210', 1, -1)
    FROM wallet_txns
    LEFT JOIN (VALUES ('Velmora', 'TIENDAS POR DEPARTAMENTO'), ('Tarnuvo', 'MEJORAMIENTO HOGAR'),
                      ('Quindal', 'SUPERMERCADOS'), ('Viajes', 'VIAJES'), ('Seguros', 'SEGUROS')
    ) AS shops(commerce_name, category) USING (commerce_name)
    WHERE response_code = '000' AND message_type IN ('0210', '0430', '5210') AND commerce_code SIMILAR TO '00[1-7]'
)
SELECT channel, txn_id, customer_id, txn_date, date_trunc('month', txn_date)::DATE AS month, category,
       (units * amount)::DECIMAL(18,2) AS amount, units, loaded_at
FROM unsigned_lines
WHERE txn_date IS NOT NULL

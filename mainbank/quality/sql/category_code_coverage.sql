-- uses: override_codes
SELECT *,
       (SELECT count(*) FROM category_map WHERE category_code::VARCHAR = code) AS map_rows,
       (SELECT count(*) FROM category_map WHERE category_code = TRY_CAST(code AS DECIMAL(38,9))) AS numeric_map_rows,
       EXISTS (FROM override_codes WHERE category_code = TRY_CAST(code AS DECIMAL(38,9))) AS overridden
FROM (
    SELECT channel, code, count(*) AS row_count, sum(amount)::DECIMAL(28,2) AS amount
    FROM (
        SELECT 'debit' AS channel, trim(category_code, E' \t\n\r') AS code, amount FROM debit_txns
        UNION ALL
        SELECT 'credit', category_code::VARCHAR, amount FROM credit_txns
    )
    GROUP BY ALL
)

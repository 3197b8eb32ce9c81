SELECT source, key_text, key_date, count(*) AS row_count, count(DISTINCT rest) AS variants
FROM (
    SELECT 'holdings' AS source, customer_id::VARCHAR AS key_text, load_date AS key_date, t::VARCHAR AS rest
    FROM holdings t
    UNION ALL
    SELECT 'income', customer_id::VARCHAR, month, t::VARCHAR FROM income t
    UNION ALL
    SELECT 'accounts', regexp_extract(account_no, '^\s*0*(\d+)\s*$', 1), load_date, [customer_id]::VARCHAR FROM accounts
    UNION ALL
    SELECT 'category_map', category_code::VARCHAR, NULL, t::VARCHAR FROM category_map t
)
WHERE key_text <> '' AND (key_date IS NOT NULL OR source = 'category_map')
GROUP BY ALL
HAVING count(*) > 1

-- uses: parsed_query_files
SELECT lower(word) AS source, path, title, malformed, count(*) AS mentions
FROM (
    SELECT *, unnest(regexp_extract_all(if(malformed, content, body), '[A-Za-z0-9_]+')) AS word FROM parsed_query_files
)
WHERE lower(word) IN ('holdings', 'accounts', 'market_debt', 'own_debt', 'income', 'account_txns', 'debit_txns',
                      'credit_txns', 'wallet_txns', 'category_map', 'merchants')
GROUP BY ALL

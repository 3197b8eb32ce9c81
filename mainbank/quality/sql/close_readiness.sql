-- uses: ledger_rows
WITH dated AS (
    SELECT ledger AS name, txn_date AS day FROM ledger_rows
    UNION ALL SELECT 'holdings', load_date FROM holdings
    UNION ALL SELECT 'accounts', load_date FROM accounts
    UNION ALL SELECT 'market_debt', month FROM market_debt
    UNION ALL SELECT 'own_debt', month FROM own_debt
    UNION ALL SELECT 'income', month FROM income
), slices AS (
    SELECT month::DATE AS period,
           unnest(['holdings', 'accounts', 'market_debt', 'own_debt', 'income', 'account_txns', 'debit_txns',
                   'credit_txns', 'wallet_txns']) AS source
    FROM generate_series(DATE '2023-06-01', DATE '2024-03-01', INTERVAL 1 MONTH) AS months(month)
), found AS (
    SELECT period, source, day
    FROM slices JOIN dated ON name = source
    WHERE CASE
        WHEN source = 'holdings' THEN day BETWEEN period AND last_day(period)
        WHEN source = 'accounts' THEN day BETWEEN period - 60 AND period
        WHEN source IN ('market_debt', 'own_debt') THEN day = period - INTERVAL 1 MONTH
        WHEN source = 'income' THEN day = period
        ELSE day BETWEEN period - INTERVAL 2 MONTH AND last_day(period) END
    QUALIFY source NOT IN ('holdings', 'accounts') OR day = max(day) OVER (PARTITION BY period, source)
)
SELECT period, source, count(day) AS row_count, count(DISTINCT day) AS distinct_dates, max(day) AS last_date,
       count(day) > 0 AS ready
FROM slices LEFT JOIN found USING (period, source)
GROUP BY ALL

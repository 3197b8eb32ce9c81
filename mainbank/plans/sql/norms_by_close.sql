-- uses: usage_by_close, profile_by_close
SELECT variant, period, customer_id,
       coalesce(max(norm) FILTER (feature = 'account_txns'), 0) AS account_txns_norm,
       coalesce(max(norm) FILTER (feature = 'payment_txns'), 0) AS payment_txns_norm,
       coalesce(max(norm) FILTER (feature = 'categories'), 0) AS categories_norm
FROM (
    SELECT *, (x - min(x) OVER population) / nullif(max(x) OVER population - min(x) OVER population, 0) AS norm
    FROM (
        SELECT variant, period, customer_id, 'account_txns' AS feature, account_txns AS x FROM usage_by_close
        UNION ALL
        SELECT variant, period, customer_id, 'payment_txns', payment_txns FROM profile_by_close
        UNION ALL
        SELECT variant, period, customer_id, 'categories', categories FROM profile_by_close
    )
    WINDOW population AS (PARTITION BY variant, period, feature)
)
WHERE customer_id IS NOT NULL
GROUP BY ALL

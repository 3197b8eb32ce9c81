-- uses: usage_by_close, profile_by_close
WITH bounded AS (
    SELECT *, min(x) OVER population AS minimum, max(x) OVER population AS maximum
    FROM (
        SELECT variant, period, 'account_txns' AS feature, account_txns AS x FROM usage_by_close
        UNION ALL SELECT variant, period, 'payment_txns', payment_txns FROM profile_by_close
        UNION ALL SELECT variant, period, 'categories', categories FROM profile_by_close
    )
    WHERE variant = 'baseline'
    WINDOW population AS (PARTITION BY period, feature)
)
SELECT period, feature, minimum, count(*) FILTER (x = minimum) AS at_minimum,
       maximum, count(*) FILTER (x = maximum) AS at_maximum, count(*) AS customers
FROM bounded
GROUP BY period, feature, minimum, maximum

-- uses: closes, signed_lines
SELECT variant, period, customer_id, count(*) AS active_months, avg(breadth) AS categories,
       avg(net_amount) AS spend, least(avg(net_count), 12) AS payment_txns
FROM (
    SELECT variant, period, customer_id, month,
           count(DISTINCT category) AS breadth, sum(amount) AS net_amount, sum(units) AS net_count
    FROM closes JOIN signed_lines ON month BETWEEN window_start AND period AND loaded_at < loaded_before
    GROUP BY ALL
)
GROUP BY ALL

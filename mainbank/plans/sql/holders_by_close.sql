-- uses: closes
SELECT variant, period, window_start, loaded_before, TRY_CAST(account_no AS DECIMAL(38,9)) AS account, customer_id
FROM (
    SELECT closes.*, max(load_date) AS load_date
    FROM closes JOIN accounts ON load_date BETWEEN period - 60 AND period
    GROUP BY ALL
) JOIN accounts USING (load_date)

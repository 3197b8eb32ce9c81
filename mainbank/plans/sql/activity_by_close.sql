-- uses: qualifying_movements, holders_by_close
SELECT variant, period, customer_id, date_trunc('month', txn_date)::DATE AS month,
       count(*) AS txn_count, sum(amount)::DECIMAL(28,2) AS amount, max(loaded_at) AS last_loaded_at
FROM qualifying_movements JOIN holders_by_close USING (account)
WHERE txn_date BETWEEN window_start AND last_day(period) AND loaded_at < loaded_before
GROUP BY ALL

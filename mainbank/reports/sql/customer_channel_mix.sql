-- uses: window_lines
SELECT customer_id,
       coalesce(sum(total) FILTER (channel = 'debit'), 0)::DECIMAL(28,2) AS debit_amount,
       coalesce(sum(total) FILTER (channel = 'credit'), 0)::DECIMAL(28,2) AS credit_amount,
       coalesce(sum(total) FILTER (channel = 'wallet'), 0)::DECIMAL(28,2) AS wallet_amount,
       sum(bought)::BIGINT AS purchases, (count(*) FILTER (bought > 0))::INTEGER AS channels_used,
       first(channel ORDER BY bought DESC, list_position(['debit', 'credit', 'wallet'], channel))
           FILTER (bought > 0) AS main_channel,
       (DATE '2024-01-31' - max(last_bought))::INTEGER AS recency_days
FROM (
    SELECT customer_id, channel, sum(amount) AS total, count(*) FILTER (units = 1) AS bought,
           max(txn_date) FILTER (units = 1) AS last_bought
    FROM window_lines
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY customer_id

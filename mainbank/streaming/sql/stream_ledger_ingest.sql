SELECT CASE WHEN txn_date IS NULL THEN 'no_date' WHEN regexp_full_match(account_no, '\s*\d+\s*') THEN 'accepted'
            ELSE 'bad_account' END AS outcome,
       date_trunc('month', txn_date)::DATE AS month,
       count(*) AS deliveries, count(DISTINCT txn_id) AS txns, sum(amount)::DECIMAL(28,2) AS amount
FROM (SELECT DISTINCT ON (txn_id, loaded_at) * FROM account_txns)
GROUP BY ALL

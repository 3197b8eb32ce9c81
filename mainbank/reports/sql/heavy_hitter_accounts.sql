SELECT account_number, count(*) AS txn_estimate, (sum(count(*)) OVER ())::BIGINT AS total_txns
FROM (SELECT regexp_extract(account_no, '^\s*0*(\d+)\s*$', 1) AS account_number FROM account_txns)
WHERE account_number <> ''
GROUP BY account_number
QUALIFY 500 * txn_estimate >= total_txns

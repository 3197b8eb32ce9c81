-- Goes through each customer's reversals of one amount in order, carrying the list of purchases claimed so far.
WITH RECURSIVE latest AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, amount, step ORDER BY txn_date, txn_id) AS turn
    FROM (FROM debit_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) = 1)
), reversals AS (
    SELECT r.txn_id, r.customer_id, r.amount, r.turn,
           list(p.txn_id ORDER BY p.txn_date DESC, p.txn_id DESC) FILTER (p.txn_id IS NOT NULL) AS candidates
    FROM latest r LEFT JOIN (FROM latest WHERE step = 'OK') p
      ON p.customer_id = r.customer_id AND p.amount = r.amount AND p.txn_date BETWEEN r.txn_date - 45 AND r.txn_date
     AND (p.txn_date < r.txn_date OR p.txn_id < r.txn_id)
    WHERE r.step = 'RV'
    GROUP BY r.txn_id, r.customer_id, r.amount, r.turn
), claims AS (
    SELECT txn_id, customer_id, amount, turn, [candidates[1]] AS claimed FROM reversals WHERE turn = 1
    UNION ALL
    SELECT r.txn_id, customer_id, amount, r.turn,
           list_append(claimed, ([id FOR id IN candidates IF NOT list_contains(claimed, id)])[1])
    FROM claims c JOIN reversals r USING (customer_id, amount)
    WHERE r.turn = c.turn + 1
)
SELECT r.txn_id, r.customer_id, r.txn_date, r.amount, p.txn_id AS purchase_txn_id,
       (r.txn_date - p.txn_date)::INTEGER AS days_after
FROM latest r LEFT JOIN claims c ON c.txn_id = r.txn_id LEFT JOIN latest p ON p.txn_id = claimed[-1]
WHERE r.step = 'RV'

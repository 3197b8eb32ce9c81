WITH regular AS (
    SELECT customer_id, regexp_extract(merchant_code, '^\s*0*(\d+)\s*$', 1) AS merchant,
           date_trunc('month', txn_date)::DATE AS month, any_value(amount) AS charge
    FROM (FROM credit_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) = 1)
    WHERE trim(txn_type, E' \t\n\r') = 'COMPRAS' AND sign IS DISTINCT FROM '-' AND amount > 0
      AND customer_id IS NOT NULL AND txn_date IS NOT NULL AND merchant <> ''
    GROUP BY ALL
    HAVING count(*) = 1
)
SELECT customer_id, merchant, min(month) AS first_month, max(month) AS last_month, count(*) AS months,
       min(charge) AS min_amount, max(charge) AS max_amount
FROM (
    SELECT *, month - to_months(row_number() OVER (PARTITION BY customer_id, merchant ORDER BY month)) AS run
    FROM regular
)
GROUP BY customer_id, merchant, run
HAVING count(*) >= 3 AND 10 * max(charge) <= 11 * min(charge)

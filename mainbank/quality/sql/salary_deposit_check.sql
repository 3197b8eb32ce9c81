-- uses: products_held, classified_movements, latest_holders
SELECT customer_id, held AS flagged, count(DISTINCT date_trunc('month', txn_date)) AS salary_months,
       max(txn_date) AS last_salary_date,
       if(salary_months >= 2, if(held, 'confirmed', 'unflagged_salary'),
          if(held, 'flag_without_salary', 'none')) AS status
FROM products_held LEFT JOIN (
    SELECT customer_id, txn_date
    FROM classified_movements JOIN latest_holders USING (account)
    WHERE txn_date BETWEEN DATE '2023-11-01' AND DATE '2024-01-31' AND reversal = 'N' AND code = 139 AND like_salary
) USING (customer_id)
WHERE product = 'payroll'
GROUP BY customer_id, held

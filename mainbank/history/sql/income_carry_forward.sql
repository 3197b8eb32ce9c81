SELECT customer_id, target::DATE AS month, i.income, i.month AS source_month,
       date_diff('month', i.month, target)::INTEGER AS age_months
FROM generate_series(DATE '2023-06-01', DATE '2024-02-01', INTERVAL 1 MONTH) AS months(target)
JOIN income i ON i.month BETWEEN target - INTERVAL 3 MONTH AND target
WHERE customer_id IS NOT NULL AND day(i.month) = 1 AND i.income > 0
QUALIFY row_number() OVER (PARTITION BY customer_id, target ORDER BY i.month DESC, i.income DESC) = 1

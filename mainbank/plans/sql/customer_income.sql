-- uses: income_by_period
SELECT customer_id, income FROM income_by_period WHERE period = DATE '2024-01-01'

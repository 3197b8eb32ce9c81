-- uses: customer_score_panel
SELECT * FROM customer_score_panel WHERE period = DATE '2024-01-01'

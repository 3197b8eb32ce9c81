-- uses: score_history
SELECT * FROM score_history WHERE period = DATE '2024-01-01'

-- uses: score_history
SELECT * FROM score_history WHERE period BETWEEN DATE '2023-11-01' AND DATE '2024-01-01'

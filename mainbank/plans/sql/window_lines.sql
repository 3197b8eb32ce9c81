-- uses: signed_lines
SELECT * FROM signed_lines WHERE txn_date BETWEEN DATE '2023-11-01' AND DATE '2024-01-31'

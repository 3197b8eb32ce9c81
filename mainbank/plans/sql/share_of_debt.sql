-- uses: debt_shares_by_month
SELECT * EXCLUDE (month) FROM debt_shares_by_month WHERE month = DATE '2023-12-01'

-- uses: profile_by_close
SELECT * EXCLUDE (variant, period) FROM profile_by_close WHERE variant = 'baseline' AND period = DATE '2024-01-01'

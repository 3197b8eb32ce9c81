-- uses: activity_by_close
SELECT * EXCLUDE (variant, period) FROM activity_by_close WHERE variant = 'baseline' AND period = DATE '2024-01-01'

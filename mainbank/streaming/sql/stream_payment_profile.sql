-- uses: profile_by_close
SELECT * EXCLUDE (variant) FROM profile_by_close WHERE variant IN ('baseline', 'open_month')

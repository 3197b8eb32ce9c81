-- uses: scores_by_close
SELECT * EXCLUDE (variant, product_points) FROM scores_by_close WHERE variant = 'baseline'

-- uses: classified_movements
SELECT * FROM classified_movements WHERE reversal = 'N' AND (is_usage OR (code = 139 AND NOT like_salary))

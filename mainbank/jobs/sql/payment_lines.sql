-- uses: signed_lines
SELECT * EXCLUDE (loaded_at) FROM signed_lines

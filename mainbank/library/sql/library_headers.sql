-- uses: parsed_query_files
SELECT path, title, description, date_text, change_note, body, malformed FROM parsed_query_files

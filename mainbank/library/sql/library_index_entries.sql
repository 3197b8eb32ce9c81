-- uses: parsed_query_files
SELECT path,
       if(malformed, 'Query ' || coalesce(title, file_name) || ' con error', title) AS label,
       if(malformed, 'query-' || coalesce(title, file_name) || '-con-error', replace(lower(title), ' ', '-')) AS anchor,
       ' - [' || label || '](#' || anchor || E')\n\n' AS entry
FROM parsed_query_files

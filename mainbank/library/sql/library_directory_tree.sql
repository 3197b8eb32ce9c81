-- uses: query_files
WITH beginnings AS (
    SELECT path, string_split(path, '/') AS parts, unnest(range(1, len(string_split(path, '/')))) AS size
    FROM library_files
)
SELECT array_to_string(parts[:size], '/') AS directory,
       if(size > 1, array_to_string(parts[:size - 1], '/'), NULL) AS parent,
       (size - 1)::INTEGER AS depth,
       replace(parts[size], '_', ' ') AS display_name,
       ' - [' || replace(parts[size], '_', ' ') || '](./' || parts[size] || E')\n\n' AS link,
       count(*) AS files_below, count(file_name) AS queries_below
FROM beginnings LEFT JOIN (SELECT path, file_name FROM query_files) USING (path)
WHERE parts[:size] <> ['']
GROUP BY ALL

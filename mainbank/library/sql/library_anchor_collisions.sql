-- uses: library_index_entries, query_files
SELECT path, directory, anchor, count(*) OVER (PARTITION BY directory, anchor) AS group_size,
       row_number() OVER by_path AS position, first(path) OVER by_path AS first_path
FROM library_index_entries JOIN query_files USING (path)
WINDOW by_path AS (PARTITION BY directory, anchor ORDER BY path)
QUALIFY group_size > 1

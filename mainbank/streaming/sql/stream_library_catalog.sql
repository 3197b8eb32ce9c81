-- uses: parsed_query_files
SELECT directory, count(*) AS query_files, count(*) FILTER (f.malformed) AS malformed,
       max(modified_at) AS last_modified,
       last(path ORDER BY modified_at, path) AS newest_path, last(title ORDER BY modified_at, path) AS newest_title
FROM parsed_query_files f
GROUP BY directory

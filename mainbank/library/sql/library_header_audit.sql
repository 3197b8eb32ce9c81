-- uses: parsed_query_files
SELECT directory, count(*) AS query_files, count(*) FILTER (f.malformed) AS malformed,
       count(*) FILTER (f.malformed AND title IS NULL) AS no_title,
       count(*) FILTER (f.malformed AND title IS NOT NULL) AS bad_blocks,
       avg(f.malformed::INTEGER) AS malformed_share
FROM parsed_query_files f
GROUP BY directory

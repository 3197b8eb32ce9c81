SELECT path, regexp_extract(path, '(?s)^(.*)/', 1) AS directory, regexp_extract(path, '[^/]*$') AS file_name,
       regexp_replace(content, '\r\n?', E'\n', 'g') AS content, modified_at
FROM library_files
WHERE ltrim(regexp_extract(path, '[^/]*$'), '.') LIKE '%.sql'

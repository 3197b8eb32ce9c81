-- uses: index_items
SELECT if(file_path IN (SELECT path FROM library_files), 'update', 'create') AS action, file_path, content
FROM (
    SELECT directory || '/README.md' AS file_path,
           concat('# ', display_name, E'\n\n## Listado de queries\n',
                  string_agg(item, '' ORDER BY path), string_agg(section, '' ORDER BY path)) AS content
    FROM library_directory_tree LEFT JOIN index_items USING (directory)
    GROUP BY directory, display_name
)

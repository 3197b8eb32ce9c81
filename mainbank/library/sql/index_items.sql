-- What each directory's index lists: its subdirectories and its query files.
-- uses: library_directory_tree, library_index_entries, library_sections
SELECT parent AS directory, directory AS path, link AS item, '' AS section
FROM library_directory_tree
UNION ALL
SELECT directory, path, entry, section
FROM query_files JOIN library_index_entries USING (path) JOIN library_sections USING (path)

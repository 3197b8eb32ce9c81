-- uses: parsed_query_files, library_index_entries
SELECT path, malformed, CASE
    WHEN malformed THEN '### ' || label || E'\nRevisa el encabezado.\n\n'
    ELSE '### ' || title
        || E'\n- #### Descripción\n    - ' || items[1]
        || E'\n\n- #### Fecha última modificación\n    - ' || items[2]
        || E'\n\n- #### Última modificación\n    - ' || items[3]
        || E'\n#### Query\n```sql\n' || regexp_replace(body, '([^\n]*\n|[^\n]+)', '  \1', 'g') || E'```\n\n'
    END AS section
FROM (
    SELECT *, [replace(field[:-2], E'\n', '\' || E'\n     ') || right(field, 1)
               FOR field IN [description, date_text, change_note]] AS items
    FROM parsed_query_files
) JOIN library_index_entries USING (path)

-- Finds each header by the numbers of its lines: the title, then the opening and closing line of each block.
-- uses: query_files
WITH split AS (
    SELECT *, regexp_extract_all(content, '[^\n]*\n|[^\n]+') AS lines FROM query_files
), titled AS (
    SELECT *, list_position([starts_with(line, '-- ') FOR line IN lines], true) AS title_at FROM split
), first_block AS (
    SELECT *, title_at + list_position(lines[title_at + 1:], E'/*\n') AS open_1,
           open_1 + list_position(lines[open_1 + 1:], E'*/\n') AS close_1
    FROM titled
), second_block AS (
    SELECT *, close_1 + list_position(lines[close_1 + 1:], E'/*\n') AS open_2,
           open_2 + list_position(lines[open_2 + 1:], E'*/\n') AS close_2
    FROM first_block
), third_block AS (
    SELECT *, close_2 + list_position(lines[close_2 + 1:], E'/*\n') AS open_3,
           open_3 + list_position(lines[open_3 + 1:], E'*/\n') AS close_3, close_3 IS NULL AS malformed
    FROM second_block
)
SELECT path, directory, file_name, content, modified_at, rtrim(lines[title_at][4:], E'\n') AS title,
       if(malformed, NULL, coalesce(list_aggr(lines[open_1 + 1:close_1 - 1], 'string_agg', ''), '')) AS description,
       if(malformed, NULL, coalesce(list_aggr(lines[open_2 + 1:close_2 - 1], 'string_agg', ''), '')) AS date_text,
       if(malformed, NULL, coalesce(list_aggr(lines[open_3 + 1:close_3 - 1], 'string_agg', ''), '')) AS change_note,
       if(malformed, NULL, coalesce(list_aggr(lines[close_3 + 1:], 'string_agg', ''), '')) AS body,
       malformed
FROM third_block

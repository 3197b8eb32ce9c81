-- uses: parsed_query_files
WITH texts AS (
    SELECT path, modified_at::DATE AS modified_date, trim(date_text, E' \t\n') AS text
    FROM parsed_query_files
    WHERE NOT malformed
), parts AS (
    SELECT *, string_split(lower(text), ' de ') AS words, CASE
        WHEN regexp_full_match(text, '[1-9]\d{3}-\d\d?-\d\d?') THEN string_split(text, '-')
        WHEN regexp_full_match(text, '\d\d?/\d\d?/[1-9]\d{3}') THEN list_reverse(string_split(text, '/'))
        WHEN regexp_full_match(text, '\d\d? [dD][eE] [A-Za-z]+ [dD][eE] [1-9]\d{3}') THEN [
            words[3],
            list_position(['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre',
                           'octubre', 'noviembre', 'diciembre'], words[2])::VARCHAR,
            words[1]]
        END AS part
    FROM texts
)
SELECT path, TRY_CAST(part[1] || '-' || part[2] || '-' || part[3] AS DATE) AS stated_date, modified_date,
       (modified_date - stated_date)::INTEGER AS days_behind,
       CASE WHEN days_behind IS NULL THEN 'unreadable' WHEN days_behind > 0 THEN 'outdated'
            WHEN days_behind < 0 THEN 'ahead' ELSE 'current' END AS status
FROM parts

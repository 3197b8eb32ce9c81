-- What must be read back from each formatted conversation, and the length that the default template gives it.
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), marked AS (
    SELECT *,
        role IS DISTINCT FROM lag(role) OVER (PARTITION BY conv_id, turn // 1024 ORDER BY turn, role, text) AS opens,
        '<\\*(\|(begin|says|more|end|endoftext)\||/?s)>|\[\\*/?INST\]' AS escaped
    FROM turns
)
SELECT conv_id,
    count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text)) AS turns_sha256,
    coalesce(sum(length(text)) FILTER (role = 'assistant'), 0)::BIGINT AS loss_chars,
    sha256(coalesce(string_agg(text, '' ORDER BY turn, text) FILTER (role = 'assistant'), '')) AS loss_sha256,
    sum(
        length(text) + len(regexp_extract_all(text, escaped))
        + if(opens, length('<|begin|><|says|><|end|> ' || role) + len(regexp_extract_all(role, escaped)), length('<|more|>'))
    )::BIGINT AS formatted_chars
FROM marked GROUP BY conv_id

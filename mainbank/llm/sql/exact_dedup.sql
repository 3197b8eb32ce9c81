-- Texts grouped by what is left of them without white space.
SELECT doc_id,
    first_value(doc_id) OVER by_claim AS keep_id,
    count(*) OVER (PARTITION BY compared) AS group_size,
    row_number() OVER by_claim = 1 AS kept,
    sha256(compared) AS text_sha256
FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS compared FROM documents)
WINDOW by_claim AS (PARTITION BY compared ORDER BY length(coalesce(text, '')) DESC, doc_id)

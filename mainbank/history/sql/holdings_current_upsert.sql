WITH seen AS (
    SELECT customer_id, min(load_date) AS first_seen, max(load_date) AS last_seen
    FROM holdings
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
), latest_rows AS (
    SELECT * FROM seen JOIN holdings USING (customer_id) WHERE load_date = last_seen
)
SELECT *, last_seen = max(last_seen) OVER () AS is_current
FROM (
    SELECT customer_id, first_seen, last_seen, max(COLUMNS(* EXCLUDE (customer_id, first_seen, last_seen, load_date)))
    FROM latest_rows
    GROUP BY ALL
)

SELECT customer_id, product, load_date, if(held, 'opened', 'closed') AS event,
       lag(load_date) OVER observations AS previous_load_date
FROM (
    SELECT customer_id, product, load_date, max(flag) >= 1 AS held
    FROM (UNPIVOT holdings ON COLUMNS(* EXCLUDE (customer_id, load_date)) INTO NAME product VALUE flag)
    WHERE customer_id IS NOT NULL AND load_date IS NOT NULL
    GROUP BY ALL
)
WINDOW observations AS (PARTITION BY customer_id, product ORDER BY load_date)
QUALIFY held <> lag(held) OVER observations

WITH listed AS (
    SELECT 'holdings' AS source, load_date, customer_id FROM holdings
    UNION SELECT 'accounts', load_date, customer_id FROM accounts
    UNION SELECT 'market_debt', month, customer_id FROM market_debt WHERE day(month) = 1
    UNION SELECT 'own_debt', month, customer_id FROM own_debt WHERE day(month) = 1
    UNION SELECT 'income', month, customer_id FROM income WHERE day(month) = 1
), loads AS (
    SELECT source, load_date, list(customer_id) AS ids
    FROM listed
    WHERE load_date IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
), neighbours AS (
    SELECT *, lag(ids) OVER in_order AS previous_ids, lead(ids) OVER in_order AS next_ids
    FROM loads
    WINDOW in_order AS (PARTITION BY source ORDER BY load_date)
)
SELECT source, load_date, len(ids) AS customers,
       if(previous_ids IS NULL, NULL, len(ids) - len(list_intersect(previous_ids, ids))) AS added,
       len(previous_ids) - len(list_intersect(previous_ids, ids)) AS dropped,
       if(previous_ids IS NULL OR next_ids IS NULL, NULL,
          len(list_intersect(previous_ids, next_ids))
              - len(list_intersect(list_intersect(previous_ids, next_ids), ids))) AS skipped,
       coalesce(10 * dropped > len(previous_ids), false) AS incomplete
FROM neighbours

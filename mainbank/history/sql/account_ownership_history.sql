WITH numbered AS (
    SELECT load_date, row_number() OVER (ORDER BY load_date) AS number
    FROM (SELECT DISTINCT load_date FROM accounts WHERE load_date IS NOT NULL)
), listed AS (
    SELECT *, number - row_number() OVER (PARTITION BY account_number, customer_id ORDER BY number) AS run
    FROM (
        SELECT DISTINCT regexp_extract(account_no, '^\s*0*(\d+)\s*$', 1) AS account_number,
               customer_id, load_date, number
        FROM accounts JOIN numbered USING (load_date)
        WHERE customer_id IS NOT NULL AND account_number <> ''
    )
), runs AS (
    SELECT account_number, customer_id, min(load_date) AS valid_from, max(number) + 1 AS number, count(*) AS loads
    FROM listed
    GROUP BY account_number, customer_id, run
)
SELECT account_number, customer_id, valid_from, load_date AS valid_to, loads FROM runs LEFT JOIN numbered USING (number)

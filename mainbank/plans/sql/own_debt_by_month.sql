SELECT month, customer_id,
       CAST(CASE WHEN bank >= 10 THEN bank ELSE 0 END AS DECIMAL(28,2)) AS bank_debt,
       CAST(CASE WHEN card >= 10 THEN card ELSE 0 END AS DECIMAL(28,2)) AS card_debt
FROM (
    SELECT month, customer_id,
           sum(amount) FILTER (entity = 'BANK') AS bank, sum(amount) FILTER (entity = 'CARD') AS card
    FROM own_debt
    WHERE debtor_type = 1 AND credit_type = 2
    GROUP BY ALL
)

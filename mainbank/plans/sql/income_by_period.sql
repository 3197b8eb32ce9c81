SELECT month AS period, customer_id,
       if(i.income IS NULL, NULL, least(greatest(i.income, 150000), 15000000))::DECIMAL(18,2) AS income
FROM income i

SELECT month, customer_id,
       if(sum(debt_thousands) >= 10, 1000 * sum(debt_thousands), 0)::DECIMAL(28,2) AS market_debt
FROM market_debt
GROUP BY ALL

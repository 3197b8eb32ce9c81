-- uses: latest_panel, customer_income, products_held
SELECT product, coalesce(c.tier, 'ALL') AS tier, coalesce(band, 'ALL') AS income_band, count(*) AS customers,
       count(*) FILTER (held) AS holders, avg(held::INTEGER) AS penetration
FROM (
    SELECT customer_id, tier, CASE
        WHEN max(income) IS NULL THEN 'unknown' WHEN max(income) < 500000 THEN 'low'
        WHEN max(income) < 1500000 THEN 'middle' ELSE 'high' END AS band
    FROM latest_panel LEFT JOIN customer_income USING (customer_id)
    GROUP BY customer_id, tier
) AS c JOIN products_held USING (customer_id)
GROUP BY product, CUBE (c.tier, band)

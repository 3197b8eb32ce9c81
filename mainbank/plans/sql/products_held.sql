-- One row per known customer of the latest close and product.
-- uses: product_holdings
SELECT customer_id, product, max(flag) >= 1 AS held
FROM (UNPIVOT product_holdings ON COLUMNS(* EXCLUDE (period, customer_id)) INTO NAME product VALUE flag)
WHERE customer_id IS NOT NULL
GROUP BY ALL

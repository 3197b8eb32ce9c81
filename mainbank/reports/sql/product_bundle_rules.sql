-- uses: products_held
WITH RECURSIVE contained AS (
    SELECT customer_id, [product] AS items FROM products_held WHERE held
    UNION ALL
    SELECT customer_id, list_append(items, product)
    FROM contained JOIN products_held USING (customer_id)
    WHERE held AND product > items[-1]
), counted AS (
    SELECT items, count(*) AS customers, (SELECT count(DISTINCT customer_id) FROM products_held) AS n
    FROM contained
    GROUP BY items
), candidates AS (
    SELECT *, [item FOR item IN items IF item <> consequent] AS rest
    FROM (SELECT *, unnest(items) AS consequent FROM counted WHERE 100 * customers >= n)
)
SELECT array_to_string(rest, ',') AS antecedent, consequent, r.customers, r.customers / r.n AS support,
       r.customers / given.customers AS confidence, confidence / (alone.customers / r.n) AS lift
FROM candidates r JOIN counted AS given ON given.items = rest JOIN counted AS alone ON alone.items = [consequent]

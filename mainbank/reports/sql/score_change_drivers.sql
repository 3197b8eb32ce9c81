-- uses: customer_score_panel
WITH parts AS (
    SELECT period, customer_id, primacy_score, unnest(range(6)) AS precedence,
           unnest(['product_points', 'debt_points', 'account_points', 'wallet_points', 'payment_points',
                   'breadth_points']) AS part,
           unnest([product_points, debt_points, account_points, wallet_points, payment_points,
                   breadth_points]) AS points
    FROM customer_score_panel
), changes AS (
    SELECT later.*, earlier.primacy_score AS previous_score, round(later.points - earlier.points, 9) AS change
    FROM parts AS earlier JOIN parts AS later USING (customer_id, part)
    WHERE later.period = earlier.period + INTERVAL 1 MONTH
)
SELECT period, customer_id, previous_score, primacy_score, if(change = 0, NULL, part) AS driver, change AS driver_change
FROM changes
QUALIFY row_number() OVER (PARTITION BY period, customer_id ORDER BY abs(change) DESC, precedence) = 1

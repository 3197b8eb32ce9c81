-- uses: customer_score_panel
WITH measured AS (
    SELECT period, measure, round(points, 9) AS x
    FROM (UNPIVOT customer_score_panel ON COLUMNS('_points$|_score$') INTO NAME measure VALUE points)
), compared AS (
    SELECT period, measure, x, 1 AS is_now, 0 AS is_base FROM measured WHERE period > DATE '2023-08-01'
    UNION ALL
    SELECT later.period, measure, x, 0, 1
    FROM measured JOIN (SELECT DISTINCT period FROM measured) AS later ON later.period > measured.period
    WHERE measured.period = DATE '2023-08-01'
), bins AS (
    SELECT period, measure, (sum(is_now) + 0.5)::DOUBLE / sum(sum(is_now) + 0.5) OVER whole AS p,
           (sum(is_base) + 0.5)::DOUBLE / sum(sum(is_base) + 0.5) OVER whole AS q
    FROM compared
    GROUP BY period, measure, floor(x / if(measure = 'primacy_score', 50, 10))
    WINDOW whole AS (PARTITION BY period, measure)
), gaps AS (
    SELECT period, measure,
           abs(sum(is_now) OVER up_to / sum(is_now) OVER whole
               - sum(is_base) OVER up_to / sum(is_base) OVER whole) AS gap
    FROM compared
    WINDOW whole AS (PARTITION BY period, measure), up_to AS (PARTITION BY period, measure ORDER BY x)
    QUALIFY sum(is_base) OVER whole > 0
)
SELECT *
FROM (SELECT period, measure, sum((p - q) * ln(p / q)) AS psi FROM bins GROUP BY ALL)
JOIN (SELECT period, measure, max(gap) AS ks FROM gaps GROUP BY ALL) USING (period, measure)

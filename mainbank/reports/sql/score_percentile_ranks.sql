-- uses: latest_panel
SELECT customer_id, primacy_score, rank() OVER (ORDER BY round(primacy_score, 9) DESC) AS score_rank,
       100 * count(*) OVER up_to / count(*) OVER () AS percentile,
       ceil(10 * count(*) OVER up_to / count(*) OVER ())::INTEGER AS decile
FROM latest_panel
WINDOW up_to AS (ORDER BY round(primacy_score, 9))

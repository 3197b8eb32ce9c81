-- uses: customer_score_panel
SELECT m3.period, customer_id, m0.primacy_score AS start_score, m0.tier AS start_tier, m3.primacy_score, m3.tier
FROM customer_score_panel m0
JOIN customer_score_panel m1 USING (customer_id)
JOIN customer_score_panel m2 USING (customer_id)
JOIN customer_score_panel m3 USING (customer_id)
WHERE m1.period = m0.period + INTERVAL 1 MONTH AND round(m1.primacy_score - m0.primacy_score, 9) < 0
  AND m2.period = m0.period + INTERVAL 2 MONTH AND round(m2.primacy_score - m1.primacy_score, 9) < 0
  AND m3.period = m0.period + INTERVAL 3 MONTH AND round(m3.primacy_score - m2.primacy_score, 9) < 0
  AND round(m0.primacy_score - m3.primacy_score, 9) >= 50

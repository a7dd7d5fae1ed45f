-- uses: risk_scores
SELECT count(*) AS total_transactions,
       count(*) FILTER (detected_fraud) AS flagged,
       count(*) FILTER (risk_tier = 'CRITICAL') AS critical_alerts,
       count(*) FILTER (risk_tier = 'HIGH') AS high_alerts,
       round(100 * sum(risk_score) FILTER (detected_fraud) / flagged) / 100 AS avg_flagged_score
FROM risk_scores

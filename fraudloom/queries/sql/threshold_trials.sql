-- uses: risk_scores
SELECT transaction_timestamp, archetype, threshold_value, threshold_unit,
       CASE archetype
           WHEN 'IMPOSSIBLE_TRAVEL' THEN ground_speed_mph > threshold_value
           WHEN 'VELOCITY_SPIKE' THEN txn_count_60s >= threshold_value
           ELSE abs(z_score) > threshold_value
       END IS TRUE AS flagged,
       labeled_fraud AND labeled_fraud_type = lower(archetype) AS fraud
FROM (
    SELECT *, 'IMPOSSIBLE_TRAVEL' AS archetype, 'mph' AS threshold_unit,
           unnest([200, 300, 400, 500, 600, 700, 800])::DOUBLE AS threshold_value
    FROM risk_scores
    UNION ALL
    SELECT *, 'VELOCITY_SPIKE', 'txn_count_60s', unnest([3, 5, 7, 8, 10, 12, 15, 20]) FROM risk_scores
    UNION ALL
    SELECT *, 'BEHAVIORAL_DRIFT', 'z_score_sigma', unnest([1.5, 2, 2.5, 3, 3.5, 4, 5]) FROM risk_scores
)

-- uses: risk_scores
WITH observations AS (
    SELECT unnest(['IMPOSSIBLE_TRAVEL', 'VELOCITY_SPIKE', 'BEHAVIORAL_DRIFT']) AS archetype,
           unnest([round(ground_speed_mph), txn_count_60s, abs(z_score)]) AS threshold_value,
           (labeled_fraud_type = lower(archetype)) IS TRUE AS fraud
    FROM risk_scores
)
SELECT DISTINCT archetype, threshold_value,
       count(*) FILTER (fraud) OVER at_least AS tp,
       count(*) FILTER (NOT fraud) OVER at_least AS fp,
       count(*) FILTER (fraud) OVER (PARTITION BY archetype) - tp AS fn,
       tp / greatest(tp + fp, 1) AS precision_score,
       tp / greatest(tp + fn, 1) AS recall_score
FROM observations
WINDOW at_least AS (PARTITION BY archetype ORDER BY threshold_value DESC NULLS LAST)
QUALIFY threshold_value IS NOT NULL

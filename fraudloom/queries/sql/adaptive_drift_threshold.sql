-- uses: detect_behavioral_drift
WITH monthly AS (
    SELECT date_trunc('month', transaction_timestamp) + INTERVAL 1 MONTH AS applies_to,
           list(abs(z_score) ORDER BY abs(z_score))[(99 * count(*) + 99) // 100] AS cutoff
    FROM detect_behavioral_drift
    WHERE z_score IS NOT NULL
    GROUP BY applies_to
)
SELECT transaction_id, z_score, coalesce(cutoff, 3) AS z_threshold,
       (abs(z_score) > z_threshold) IS TRUE AS flag_adaptive_drift
FROM detect_behavioral_drift
LEFT JOIN monthly ON applies_to = date_trunc('month', transaction_timestamp)

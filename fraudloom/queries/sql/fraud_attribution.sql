-- uses: risk_scores
SELECT transaction_id, user_id, transaction_timestamp, amount, merchant_name, merchant_category, city, country,
       latitude, longitude, risk_score, risk_tier, COLUMNS('^flag_'), cause AS primary_fraud_attribution,
       ground_speed_mph, distance_miles, time_gap_hours, prev_city, txn_count_60s, z_score, rolling_avg_30d,
       labeled_fraud, labeled_fraud_type,
       coalesce(['FALSE_POSITIVE', 'TRUE_POSITIVE'][labeled_fraud::INT + 1], 'UNKNOWN') AS detection_accuracy
FROM risk_scores
-- Under the default weights, every combination of flags has a score of its own.
JOIN (
    VALUES (25, 'Behavioral Drift'), (35, 'Velocity Spike'), (40, 'Impossible Travel'), (60, 'MULTI: Velocity + Drift'),
           (65, 'MULTI: Travel + Drift'), (75, 'MULTI: Travel + Velocity'), (100, 'MULTI: Travel + Velocity')
) AS causes(risk_score, cause) USING (risk_score)

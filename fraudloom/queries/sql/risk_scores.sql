-- uses: detect_impossible_travel, detect_velocity_spikes, detect_behavioral_drift
SELECT payment.* EXCLUDE (ingested_at) RENAME (is_fraud AS labeled_fraud, fraud_type AS labeled_fraud_type),
       flag_impossible_travel, flag_velocity_spike, flag_behavioral_drift,
       ground_speed_mph, distance_miles, time_gap_hours, prev_city, txn_count_60s, amount_sum_60s,
       z_score, rolling_avg_30d, rolling_std_30d,
       40 * flag_impossible_travel::INT + 35 * flag_velocity_spike::INT + 25 * flag_behavioral_drift::INT AS risk_score,
       if(risk_score >= 60, 'CRITICAL', if(risk_score >= 35, 'HIGH', if(risk_score >= 25, 'MEDIUM', 'LOW')))
           AS risk_tier,
       risk_score > 0 AS detected_fraud
FROM valid_transactions AS payment
JOIN detect_impossible_travel USING (transaction_id)
JOIN detect_velocity_spikes USING (transaction_id)
JOIN detect_behavioral_drift USING (transaction_id)

-- uses: incremental_append
SELECT *,
       40 * flag_impossible_travel::INT + 35 * flag_velocity_spike::INT + 25 * flag_behavioral_drift::INT AS risk_score,
       if(risk_score >= 60, 'CRITICAL', if(risk_score >= 35, 'HIGH', if(risk_score >= 25, 'MEDIUM', 'LOW')))
           AS risk_tier,
       risk_score > 0 AS detected_fraud
FROM (
    SELECT transaction_id, valid_transactions.user_id, ground_speed_mph, txn_count_60s, z_score,
           coalesce(COLUMNS('^flag_.*'), false) AS '\0'
    FROM valid_transactions
    LEFT JOIN incremental_append USING (transaction_id)
)

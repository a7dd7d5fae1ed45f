-- uses: stage_transactions, user_risk_profiles, fraud_attribution, model_evaluation, threshold_calibration
SELECT 'stage_transactions' AS table_name, to_json(t) AS record FROM stage_transactions AS t
UNION ALL SELECT 'stage_user_profiles', to_json(t) FROM user_profiles AS t
UNION ALL SELECT 'detect_impossible_travel', to_json(t) FROM detect_impossible_travel AS t
UNION ALL SELECT 'detect_velocity_spikes', to_json(t) FROM detect_velocity_spikes AS t
UNION ALL SELECT 'detect_behavioral_drift', to_json(t) FROM detect_behavioral_drift AS t
UNION ALL SELECT 'risk_scores', to_json(t) FROM risk_scores AS t
UNION ALL SELECT 'user_risk_profiles', to_json(t) FROM user_risk_profiles AS t
UNION ALL SELECT 'fraud_attribution', to_json(t) FROM fraud_attribution AS t
UNION ALL SELECT 'model_evaluation', to_json(t) FROM model_evaluation AS t
UNION ALL SELECT 'threshold_calibration', to_json(t) FROM threshold_calibration AS t

-- uses: user_risk_profiles, fraud_attribution, model_evaluation, threshold_calibration
SELECT 'gold_risk_scores' AS table_name, count(*) AS row_count, 27 AS column_count FROM risk_scores
UNION ALL SELECT 'gold_user_risk_profiles', count(*), 13 FROM user_risk_profiles
UNION ALL SELECT 'gold_fraud_attribution', count(*), 26 FROM fraud_attribution
UNION ALL SELECT 'gold_model_evaluation', count(*), 11 FROM model_evaluation
UNION ALL SELECT 'gold_threshold_calibration', count(*), 9 FROM threshold_calibration

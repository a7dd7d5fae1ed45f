WITH declared(table_name, check_name, column_names) AS (
    VALUES
        ('stage_transactions', 'not_null',
            ['transaction_id', 'user_id', 'transaction_timestamp', 'amount', 'latitude', 'longitude']),
        ('stage_transactions', 'unique', ['transaction_id']),
        ('stage_user_profiles', 'not_null', ['user_id']),
        ('stage_user_profiles', 'unique', ['user_id']),
        ('detect_impossible_travel', 'not_null', ['transaction_id', 'flag_impossible_travel']),
        ('detect_velocity_spikes', 'not_null', ['transaction_id', 'flag_velocity_spike']),
        ('detect_behavioral_drift', 'not_null', ['transaction_id', 'flag_behavioral_drift']),
        ('risk_scores', 'not_null', ['transaction_id', 'risk_score', 'risk_tier']),
        ('risk_scores', 'unique', ['transaction_id']),
        ('risk_scores', 'accepted_values', ['risk_tier']),
        ('user_risk_profiles', 'not_null', ['user_id', 'user_risk_tier']),
        ('user_risk_profiles', 'unique', ['user_id']),
        ('user_risk_profiles', 'accepted_values', ['user_risk_tier']),
        ('fraud_attribution', 'not_null', ['transaction_id', 'primary_fraud_attribution']),
        ('model_evaluation', 'not_null', ['archetype', 'precision_score', 'recall_score', 'f1_score']),
        ('model_evaluation', 'unique', ['archetype']),
        ('model_evaluation', 'accepted_values', ['archetype']),
        ('threshold_calibration', 'not_null', ['archetype', 'threshold_value'])
)
SELECT table_name, unnest(column_names) AS column_name, check_name FROM declared

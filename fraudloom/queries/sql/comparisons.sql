-- uses: risk_scores
SELECT transaction_timestamp,
       unnest(['OVERALL', 'IMPOSSIBLE_TRAVEL', 'VELOCITY_SPIKE', 'BEHAVIORAL_DRIFT']) AS archetype,
       unnest([detected_fraud, flag_impossible_travel, flag_velocity_spike, flag_behavioral_drift]) AS flagged,
       if(archetype = 'OVERALL', labeled_fraud, (labeled_fraud_type = lower(archetype)) IS TRUE) AS fraud
-- The empty row counts in no cell, but gives every archetype a result when there are no transactions.
FROM (SELECT * FROM risk_scores UNION ALL BY NAME SELECT NULL AS transaction_id)

-- uses: fraud_attribution
SELECT config_name, transaction_id, least(points, 100) AS risk_score,
       if(points >= tier_critical, 'CRITICAL',
          if(points >= tier_high, 'HIGH', if(points >= tier_medium, 'MEDIUM', 'LOW'))) AS risk_tier,
       previous_tier
FROM (
    SELECT * RENAME (risk_tier AS previous_tier),
           weight_impossible_travel * flag_impossible_travel::INT + weight_velocity_spike * flag_velocity_spike::INT
               + weight_behavioral_drift * flag_behavioral_drift::INT AS points
    FROM (
        SELECT *, unnest((SELECT list(setting) FROM scoring_configs AS setting), max_depth := 2) FROM fraud_attribution
    )
)

-- uses: user_risk_profiles
SELECT count(*) AS total_transactions,
       count(*) FILTER (detected_fraud) AS flagged,
       count(*) FILTER (risk_tier = 'CRITICAL') AS critical_alerts,
       count(*) FILTER (risk_tier = 'HIGH') AS high_alerts,
       count(*) FILTER (flag_impossible_travel) AS travel_flags,
       count(*) FILTER (flag_velocity_spike) AS velocity_flags,
       count(*) FILTER (flag_behavioral_drift) AS drift_flags,
       (SELECT count(*) FROM user_risk_profiles WHERE max_risk_score >= 35) AS users_at_risk,
       round(10_000 * flagged / nullif(total_transactions, 0)) / 100 AS flagged_pct
FROM risk_scores

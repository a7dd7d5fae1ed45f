-- uses: all_velocity_bursts, user_risk_profiles
SELECT 'ground_speed_mph' AS measure, 50 AS bins, round(ground_speed_mph)::HUGEINT * 100 AS hundredths
FROM risk_scores
WHERE flag_impossible_travel
UNION ALL
SELECT 'txn_count', 30, txn_count * 100 FROM all_velocity_bursts
UNION ALL
SELECT 'z_score', 50, round(z_score::DECIMAL(24, 4) * 100)::HUGEINT FROM risk_scores WHERE flag_behavioral_drift
UNION ALL
SELECT 'avg_risk_score', 50, round(avg_risk_score::DECIMAL(18, 12) * 10)::HUGEINT * 10 FROM user_risk_profiles

-- uses: risk_scores
SELECT user_id, home_city, home_country,
       arg_max(risk_tier, risk_score) AS user_risk_tier,
       count(*) AS total_transactions,
       sum(amount::DECIMAL(18, 2))::DOUBLE AS total_spend,
       count(*) FILTER (flag_impossible_travel) AS impossible_travel_count,
       count(*) FILTER (flag_velocity_spike) AS velocity_spike_count,
       count(*) FILTER (flag_behavioral_drift) AS behavioral_drift_count,
       impossible_travel_count + velocity_spike_count + behavioral_drift_count AS total_flags,
       sum(risk_score) / count(*) AS avg_risk_score,
       max(risk_score) AS max_risk_score,
       round(10_000 * count(*) FILTER (detected_fraud) / count(*)) / 100 AS fraud_rate_pct
FROM risk_scores
LEFT JOIN (SELECT DISTINCT * FROM user_profiles) USING (user_id)
GROUP BY user_id, home_city, home_country

-- uses: risk_scores
SELECT lower(trim(merchant_name, ' ')) AS merchant,
       count(*) AS transactions,
       count(*) FILTER (detected_fraud) AS alerts,
       count(*) FILTER (flag_velocity_spike) AS velocity_alerts,
       count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (detected_fraud) AS alerted_users,
       coalesce(sum(amount::DECIMAL(18, 2)) FILTER (detected_fraud), 0)::DOUBLE AS alert_amount,
       alerts / transactions AS alert_rate
FROM risk_scores
WHERE merchant <> ''
GROUP BY merchant

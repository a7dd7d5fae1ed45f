-- uses: risk_scores
WITH spaced AS (
    SELECT *, lag(transaction_timestamp) OVER (PARTITION BY user_id ORDER BY transaction_timestamp) AS time_before
    FROM risk_scores
    WHERE labeled_fraud
),
numbered AS (
    SELECT *, count(*) FILTER (transaction_timestamp > time_before + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY transaction_timestamp) AS incident
    FROM spaced
),
alerted AS (
    SELECT *, min(transaction_timestamp) FILTER (detected_fraud) OVER (PARTITION BY user_id, incident) AS first_alert_at
    FROM numbered
)
SELECT user_id, min(transaction_timestamp) AS incident_start, max(transaction_timestamp) AS incident_end,
       count(*) AS transactions, count(*) FILTER (detected_fraud) AS alerts, first_alert_at,
       date_diff('microsecond', incident_start, first_alert_at) / 1e6 AS seconds_to_alert,
       coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS total_amount,
       coalesce(sum(amount::DECIMAL(18, 2)) FILTER ((transaction_timestamp < first_alert_at) IS NOT FALSE), 0)::DOUBLE
           AS amount_before_alert
FROM alerted
GROUP BY user_id, incident, first_alert_at

-- uses: fraud_attribution
WITH spaced AS (
    SELECT *, lag(transaction_timestamp) OVER (PARTITION BY user_id ORDER BY transaction_timestamp) AS time_before
    FROM fraud_attribution
),
numbered AS (
    SELECT *, count(*) FILTER (transaction_timestamp > time_before + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY transaction_timestamp) AS case_number
    FROM spaced
)
SELECT user_id, min(transaction_timestamp) AS case_start, max(transaction_timestamp) AS case_end,
       count(*) AS alert_count, sum(amount::DECIMAL(18, 2))::DOUBLE AS total_amount, max(risk_score) AS max_risk_score,
       first(transaction_id ORDER BY risk_score DESC, transaction_timestamp, transaction_id) AS lead_transaction_id
FROM numbered
GROUP BY user_id, case_number

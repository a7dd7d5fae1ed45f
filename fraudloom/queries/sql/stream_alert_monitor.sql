-- uses: on_time_transactions
SELECT date_trunc('hour', transaction_timestamp) AS hour_start, country, count(*) AS transactions,
       count(*) FILTER (detected_fraud) AS alerts, count(*) FILTER (risk_tier = 'CRITICAL') AS critical_alerts,
       coalesce(sum(amount::DECIMAL(18, 2)) FILTER (detected_fraud), 0)::DOUBLE AS alert_amount
FROM {{risk_scores with valid_transactions = on_time_transactions}}
GROUP BY ALL

-- uses: fraud_attribution
SELECT row_number() OVER (ORDER BY risk_score DESC, transaction_id)::INT AS queue_position,
       COLUMNS('^(transaction_.*|user_id|amount|merchant_.*|city|country|risk_.*|primary_fraud_attribution)$'),
       round(ground_speed_mph) AS ground_speed_mph, txn_count_60s,
       round(z_score::DECIMAL(18, 4), 2)::DOUBLE AS z_score, detection_accuracy
FROM fraud_attribution
WHERE risk_tier = 'CRITICAL'
QUALIFY queue_position <= 100

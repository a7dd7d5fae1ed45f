-- uses: valid_transactions
SELECT DISTINCT report_id, transaction_id, user_id, transaction_timestamp, amount, reported_at,
       fraud_reports.is_fraud AS reported_fraud,
       (epoch_us(reported_at) - epoch_us(transaction_timestamp)) / 3.6e9 AS delay_hours
FROM fraud_reports
JOIN valid_transactions USING (transaction_id)
WHERE reported_at BETWEEN transaction_timestamp AND transaction_timestamp + INTERVAL 1440 HOUR

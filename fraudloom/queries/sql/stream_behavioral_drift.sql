-- uses: on_time_transactions
SELECT transaction_id, user_id, transaction_timestamp, amount, rolling_avg_30d, rolling_std_30d, txn_count_30d, z_score
FROM {{detect_behavioral_drift with valid_transactions = on_time_transactions}}
WHERE flag_behavioral_drift

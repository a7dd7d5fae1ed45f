-- uses: appended_transactions
SELECT transaction_id, user_id, transaction_timestamp, run_number,
       ground_speed_mph, txn_count_60s, z_score, txn_count_30d, COLUMNS('^flag_')
FROM {{risk_scores with valid_transactions = appended_transactions}}
JOIN (
    SELECT transaction_id, txn_count_30d
    FROM {{detect_behavioral_drift with valid_transactions = appended_transactions}}
) USING (transaction_id)

-- uses: detect_behavioral_drift
SELECT transaction_id, user_id, transaction_timestamp, COLUMNS('_30d$') FROM detect_behavioral_drift

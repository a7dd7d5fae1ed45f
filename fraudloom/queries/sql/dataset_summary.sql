SELECT count(*) AS total_rows,
       count(*) FILTER (NOT is_fraud) AS legitimate_rows,
       count(*) FILTER (is_fraud) AS fraud_rows,
       count(*) FILTER (is_fraud IS NULL) AS unlabeled_rows,
       count(*) FILTER (fraud_type = 'impossible_travel') AS impossible_travel_rows,
       count(*) FILTER (fraud_type = 'velocity_spike') AS velocity_spike_rows,
       count(*) FILTER (fraud_type = 'behavioral_drift') AS behavioral_drift_rows,
       fraud_rows / nullif(fraud_rows + legitimate_rows, 0) AS fraud_rate,
       min(txn_timestamp) AS first_timestamp,
       max(txn_timestamp) AS last_timestamp
FROM raw_transactions

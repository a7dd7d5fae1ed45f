-- uses: on_time_transactions
SELECT transaction_id, user_id, transaction_timestamp, amount, txn_count_60s, amount_sum_60s
FROM {{detect_velocity_spikes with valid_transactions = on_time_transactions}}
WHERE flag_velocity_spike

-- uses: detect_velocity_spikes
SELECT transaction_id, user_id, transaction_timestamp, COLUMNS('_60s$') FROM detect_velocity_spikes

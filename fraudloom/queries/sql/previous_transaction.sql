-- uses: detect_impossible_travel
SELECT transaction_id, user_id, transaction_timestamp, COLUMNS('^prev_') FROM detect_impossible_travel

-- uses: on_time_transactions
SELECT transaction_id, user_id, transaction_timestamp, amount, city, prev_transaction_id, prev_city,
       time_gap_hours, distance_miles, ground_speed_mph
FROM {{detect_impossible_travel with valid_transactions = on_time_transactions}}
WHERE flag_impossible_travel

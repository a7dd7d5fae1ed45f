-- uses: detect_impossible_travel
SELECT transaction_id, user_id, transaction_timestamp, time_gap_hours, distance_miles, ground_speed_mph
FROM detect_impossible_travel

-- uses: detect_impossible_travel
SELECT transaction_id, prev_latitude, prev_longitude, latitude, longitude, distance_miles
FROM detect_impossible_travel
WHERE distance_miles IS NOT NULL

-- uses: valid_transactions
SELECT * EXCLUDE (merchant_name, ingested_at, earlier, half_chord_squared),
       earlier.transaction_id AS prev_transaction_id,
       earlier.transaction_timestamp AS prev_timestamp,
       earlier.city AS prev_city,
       earlier.latitude AS prev_latitude,
       earlier.longitude AS prev_longitude,
       (epoch_us(transaction_timestamp) - epoch_us(prev_timestamp)) / 3.6e9 AS time_gap_hours,
       if(half_chord_squared IS NULL, NULL, 2 * 3959 * asin(sqrt(least(greatest(half_chord_squared, 0), 1))))
           AS distance_miles,
       distance_miles / nullif(time_gap_hours, 0) AS ground_speed_mph,
       (ground_speed_mph > 500) IS TRUE AS flag_impossible_travel
FROM (
    SELECT *,
           sin(radians(latitude - earlier.latitude) / 2) ** 2
               + cos(radians(earlier.latitude)) * cos(radians(latitude))
               * sin(radians(longitude - earlier.longitude) / 2) ** 2 AS half_chord_squared
    FROM (
        SELECT *, lag(payment) OVER (PARTITION BY user_id ORDER BY transaction_timestamp, transaction_id) AS earlier
        FROM valid_transactions AS payment
    )
)

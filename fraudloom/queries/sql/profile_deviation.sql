-- uses: valid_transactions
SELECT transaction_id, user_id, found IS TRUE AS has_profile,
       if(half_chord_squared IS NULL, NULL, 2 * 3959 * asin(sqrt(least(greatest(half_chord_squared, 0), 1))))
           AS miles_from_home,
       if(std_amount > 0, (amount - avg_amount) / std_amount, NULL) AS profile_z
FROM (
    SELECT *,
           sin(radians(latitude - home_lat) / 2) ** 2
               + cos(radians(home_lat)) * cos(radians(latitude)) * sin(radians(longitude - home_lon) / 2) ** 2
               AS half_chord_squared
    FROM valid_transactions
    LEFT JOIN (SELECT DISTINCT *, true AS found FROM user_profiles) USING (user_id)
)

-- uses: detect_impossible_travel
WITH centres AS (
    SELECT DISTINCT ON (place)
           [nfc_normalize(lower(trim(regexp_replace(name, '[\s\pZ]+', ' ', 'g')))) FOR name IN [city, country]]
               AS place,
           radians(latitude) AS north, radians(longitude) AS east
    FROM places
    ORDER BY place_id
),
measured AS (
    SELECT *,
           [
               2 * 3959 * asin(sqrt(least(1, abs(
                   sin((point[1] - north) / 2) ** 2 + cos(north) * cos(point[1]) * sin((point[2] - east) / 2) ** 2
               ))))
               FOR point IN [[radians(latitude), radians(longitude)], [radians(longitude), radians(latitude)]]
           ] AS miles
    FROM valid_transactions
    JOIN centres
        ON place = [nfc_normalize(lower(trim(regexp_replace(name, '[\s\pZ]+', ' ', 'g')))) FOR name IN [city, country]]
    WHERE latitude + longitude IS NOT NULL
)
SELECT transaction_id, merchant_name, city, country, latitude, longitude, miles[1] AS miles_from_city,
       if(latitude = 0 AND longitude = 0, 'ZERO', if(miles[2] <= 100, 'SWAPPED', 'ELSEWHERE')) AS fault,
       flag_impossible_travel
FROM measured
JOIN (SELECT transaction_id, flag_impossible_travel FROM detect_impossible_travel) USING (transaction_id)
WHERE miles_from_city > 100

-- uses: risk_scores
SELECT row_number() OVER (ORDER BY round(leg.ground_speed_mph) DESC, transaction_id)::INT AS list_position,
       transaction_id, leg.user_id, leg.transaction_timestamp, leg.amount, leg.city, leg.prev_city,
       round(leg.distance_miles, 1) AS distance_miles, round(leg.ground_speed_mph) AS ground_speed_mph,
       round((epoch_us(leg.transaction_timestamp) - epoch_us(prev_timestamp)) / 6e6) / 10 AS time_gap_minutes,
       risk_score
FROM detect_impossible_travel AS leg
JOIN risk_scores USING (transaction_id)
WHERE leg.flag_impossible_travel
QUALIFY list_position <= 500

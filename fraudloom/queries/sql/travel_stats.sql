-- uses: risk_scores
SELECT count(*) AS total_flags, round(favg(ground_speed_mph)) AS avg_speed, round(max(ground_speed_mph)) AS max_speed,
       round(favg(distance_miles)) AS avg_distance
FROM risk_scores
WHERE flag_impossible_travel

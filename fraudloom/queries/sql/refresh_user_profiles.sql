-- uses: risk_scores
WITH observed AS (
    SELECT user_id, round(sum(cents) / count(*)) / 100 + 0 AS mean,
           round(sqrt(count(*) * sum(cents * cents) - sum(cents) * sum(cents)) / count(*)) / 100 AS deviation
    FROM (SELECT user_id, round(amount * 100)::HUGEINT AS cents FROM risk_scores WHERE NOT detected_fraud)
    WHERE cents IS NOT NULL
    GROUP BY user_id
    HAVING count(*) >= 5
)
SELECT user_id, home_city, home_country, home_lat, home_lon,
       coalesce(mean, avg_amount) AS avg_amount, coalesce(deviation, std_amount) AS std_amount,
       CASE WHEN mean IS NULL THEN 'KEPT' WHEN stated THEN 'UPDATED' ELSE 'INSERTED' END AS change_type
FROM (SELECT DISTINCT *, true AS stated FROM user_profiles)
FULL JOIN observed USING (user_id)

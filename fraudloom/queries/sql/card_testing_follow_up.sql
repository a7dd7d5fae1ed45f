-- uses: risk_scores
WITH spaced AS (
    SELECT user_id, transaction_timestamp AS made_at,
           lag(made_at) OVER (PARTITION BY user_id ORDER BY made_at) AS time_before
    FROM risk_scores
    WHERE flag_velocity_spike
),
numbered AS (
    SELECT *, count(*) FILTER (made_at > time_before + INTERVAL 60 SECOND)
                  OVER (PARTITION BY user_id ORDER BY made_at) AS episode_number
    FROM spaced
),
episodes AS (
    SELECT user_id, min(made_at) AS episode_start, max(made_at) AS episode_end, count(*) AS flagged_count
    FROM numbered
    GROUP BY user_id, episode_number
)
SELECT episodes.*, count(transaction_id) AS follow_up_count, count(*) FILTER (detected_fraud) AS follow_up_alerts,
       coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS follow_up_amount
FROM episodes
LEFT JOIN (SELECT * FROM risk_scores WHERE NOT flag_velocity_spike) AS later
    ON later.user_id = episodes.user_id
    AND transaction_timestamp > episode_end
    AND transaction_timestamp <= episode_end + INTERVAL 24 HOUR
GROUP BY ALL

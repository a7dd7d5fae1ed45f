-- uses: detect_velocity_spikes
WITH RECURSIVE visits AS (
    SELECT user_id, nullif(merchant_name, '') AS merchant, count(*) AS alerts
    FROM valid_transactions
    WHERE transaction_id IN (SELECT transaction_id FROM detect_velocity_spikes WHERE flag_velocity_spike)
    GROUP BY ALL
),
reachable(user_id, other) AS (
    SELECT user_id, user_id FROM visits
    UNION
    SELECT reachable.user_id, onward.user_id
    FROM reachable
    JOIN visits AS here ON here.user_id = reachable.other
    JOIN visits AS onward ON onward.merchant = here.merchant
),
members AS (SELECT user_id, min(other) AS ring_id FROM reachable GROUP BY user_id),
rings AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_users, sum(alerts)::BIGINT AS ring_alerts
    FROM members
    JOIN visits USING (user_id)
    GROUP BY ring_id
)
SELECT * FROM members JOIN rings USING (ring_id)

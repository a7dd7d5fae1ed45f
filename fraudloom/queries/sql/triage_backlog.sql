-- uses: fraud_attribution, accepted_decisions
WITH alerts AS (
    SELECT transaction_id, risk_tier, ingested_at::DATE AS arrival
    FROM fraud_attribution
    JOIN valid_transactions USING (transaction_id)
),
days AS (
    SELECT unnest(generate_series(min(arrival), greatest(max(arrival), max(decided_at)::DATE), INTERVAL 1 DAY))::DATE
               AS day
    FROM alerts
    LEFT JOIN accepted_decisions USING (transaction_id)
),
states AS (
    SELECT day, alerts.transaction_id, risk_tier, arrival,
           coalesce(last(disposition ORDER BY decided_at, decision_id), 'NEW') AS state
    FROM days
    JOIN alerts ON true
    LEFT JOIN accepted_decisions AS decided
        ON decided.transaction_id = alerts.transaction_id AND decided_at::DATE <= day
    GROUP BY day, alerts.transaction_id, risk_tier, arrival
)
SELECT day, risk_tier, count(*) FILTER (arrival = day) AS arrived,
       count(*) FILTER (arrival <= day AND state = 'NEW') AS unreviewed,
       count(*) FILTER (arrival <= day AND state = 'INVESTIGATING') AS investigating,
       count(*) FILTER (arrival <= day AND state = 'ESCALATED') AS escalated,
       count(*) FILTER (arrival <= day AND state IN ('CONFIRMED_FRAUD', 'FALSE_POSITIVE')) AS closed,
       avg(day - arrival) FILTER (arrival <= day AND state NOT IN ('CONFIRMED_FRAUD', 'FALSE_POSITIVE'))
           AS mean_open_days
FROM states
GROUP BY day, risk_tier

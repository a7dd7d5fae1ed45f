-- uses: risk_scores
SELECT user_id, min(transaction_timestamp) AS burst_start, count(*) AS txn_count,
       sum(cents) / 100 AS total_amount, round(sum(cents) / count(cents)) / 100 + 0 AS avg_amount,
       city, max(risk_score) AS max_risk_score
FROM (SELECT *, round(amount * 100)::BIGINT AS cents FROM risk_scores WHERE flag_velocity_spike)
GROUP BY user_id, city, time_bucket(INTERVAL 1 MINUTE, transaction_timestamp)

-- uses: risk_scores
SELECT count(*) AS total_flags,
       round(10 * sum(txn_count_60s) / count(*)) / 10 AS avg_burst_size,
       round(sum(round(amount * 100)::BIGINT) / count(amount)) / 100 + 0 AS avg_amount
FROM risk_scores
WHERE flag_velocity_spike

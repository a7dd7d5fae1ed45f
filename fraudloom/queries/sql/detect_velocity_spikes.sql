-- uses: valid_transactions
SELECT * EXCLUDE (merchant_name, latitude, longitude, ingested_at),
       count(*) OVER burst AS txn_count_60s,
       sum(round(amount * 100)::HUGEINT) OVER burst / 100 AS amount_sum_60s,
       round(sum(round(amount * 100)::HUGEINT) OVER burst / count(amount) OVER burst) / 100 + 0 AS amount_avg_60s,
       count(*) OVER burst >= 10 AS flag_velocity_spike
FROM valid_transactions
WINDOW burst AS (PARTITION BY user_id ORDER BY epoch_us(transaction_timestamp) RANGE 60_000_000 PRECEDING)

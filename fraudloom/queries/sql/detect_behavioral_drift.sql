-- uses: valid_transactions
SELECT * EXCLUDE (merchant_name, latitude, longitude, ingested_at, cents, baseline_rows, n, total, spread, distance),
       round(total / n) / 100 + 0 AS rolling_avg_30d,
       round(sqrt(spread) / n) / 100 AS rolling_std_30d,
       baseline_rows AS txn_count_30d,
       if(baseline_rows >= 5 AND spread > 0, round(distance * 10_000 / sqrt(spread)) / 10_000 + 0, NULL) AS z_score,
       z_score IS NOT NULL AND distance * distance > 9 * spread AS flag_behavioral_drift
FROM (
    SELECT *,
           count(*) OVER baseline AS baseline_rows,
           count(cents) OVER baseline AS n,
           sum(cents) OVER baseline AS total,
           n * sum(cents * cents) OVER baseline - total * total AS spread,
           n * cents - total AS distance
    FROM (SELECT *, round(amount * 100)::HUGEINT AS cents FROM valid_transactions)
    WINDOW baseline AS (
        PARTITION BY user_id ORDER BY epoch_us(transaction_timestamp)
        RANGE BETWEEN 720 * 3_600_000_000 PRECEDING AND 1_000_000 PRECEDING
    )
)

-- uses: valid_transactions
SELECT limit_hours, count(transaction_id) AS late_transactions, count(*) FILTER (is_fraud) AS late_frauds,
       count(transaction_id) / (SELECT nullif(count(*), 0) FROM valid_transactions) AS late_share
FROM unnest([1, 6, 24, 72, 168, 720]) AS limits(limit_hours)
LEFT JOIN valid_transactions ON ingested_at > transaction_timestamp + to_hours(limit_hours)
GROUP BY limit_hours

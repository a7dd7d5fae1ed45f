-- uses: valid_transactions, stream_feed_ingest
WITH together AS (
    SELECT * FROM valid_transactions
    UNION ALL BY NAME
    SELECT *
    FROM stream_feed_ingest
    WHERE received_at <= transaction_timestamp + INTERVAL 24 HOUR
      AND transaction_id NOT IN (SELECT transaction_id FROM valid_transactions)
)
SELECT transaction_id, user_id, transaction_timestamp, amount, ground_speed_mph, txn_count_60s, z_score,
       COLUMNS('^flag_'), risk_score, risk_tier, detected_fraud
FROM {{risk_scores with valid_transactions = together}}
WHERE message_id IS NOT NULL

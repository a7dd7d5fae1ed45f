-- uses: valid_transactions
SELECT * FROM valid_transactions WHERE ingested_at <= transaction_timestamp + INTERVAL 24 HOUR

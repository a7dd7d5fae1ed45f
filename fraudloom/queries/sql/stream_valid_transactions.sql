-- uses: valid_transactions
SELECT *, ingested_at > transaction_timestamp + INTERVAL 24 HOUR AS is_late FROM valid_transactions

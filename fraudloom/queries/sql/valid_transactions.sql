SELECT DISTINCT ON (transaction_id) * RENAME (txn_timestamp AS transaction_timestamp)
FROM raw_transactions
WHERE user_id IS NOT NULL AND txn_timestamp IS NOT NULL
ORDER BY transaction_id, ingested_at

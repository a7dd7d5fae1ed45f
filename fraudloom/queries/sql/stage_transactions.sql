SELECT * EXCLUDE (ingested_at) RENAME (txn_timestamp AS transaction_timestamp) FROM raw_transactions

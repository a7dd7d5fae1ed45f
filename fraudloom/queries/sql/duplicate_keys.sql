SELECT table_name, column_name, key_value, count(*) AS n_records
FROM (
    SELECT 'raw_transactions', 'transaction_id', transaction_id FROM raw_transactions
    UNION ALL
    SELECT 'user_profiles', 'user_id', user_id FROM user_profiles
) AS keys(table_name, column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING n_records > 1

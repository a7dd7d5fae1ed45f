SELECT *, failures = 0 AS passed
FROM (
    SELECT 'raw_transactions', 'transaction_id', 'unique', count(transaction_id)
    FROM (SELECT transaction_id FROM raw_transactions GROUP BY transaction_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'user_profiles', 'user_id', 'unique', count(user_id)
    FROM (SELECT user_id FROM user_profiles GROUP BY user_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'triage_decisions', 'decision_id', 'unique', count(decision_id)
    FROM (SELECT decision_id FROM triage_decisions GROUP BY decision_id HAVING count(*) > 1)
) AS checks(table_name, column_name, check_name, failures)

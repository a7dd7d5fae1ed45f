SELECT table_name, column_name, 'not_null' AS check_name, failures, failures = 0 AS passed
FROM (
    UNPIVOT (
        SELECT 'raw_transactions' AS table_name,
               count(*) - count(COLUMNS('^(.*_id|txn_timestamp|amount|latitude|longitude|ingested_at)$'))
        FROM raw_transactions
        UNION ALL BY NAME
        SELECT 'user_profiles' AS table_name, count(*) - count(user_id) AS user_id FROM user_profiles
        UNION ALL BY NAME
        SELECT 'triage_decisions' AS table_name, count(*) - count(COLUMNS(* EXCLUDE (analyst_id, analyst_notes)))
        FROM triage_decisions
    ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE failures
)

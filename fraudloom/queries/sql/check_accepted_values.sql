-- uses: unaccepted_values
SELECT table_name, column_name, 'accepted_values' AS check_name, count(bad_value) AS failures, failures = 0 AS passed
FROM (VALUES ('raw_transactions', 'fraud_type'), ('triage_decisions', 'disposition')) AS checks(table_name, column_name)
LEFT JOIN unaccepted_values USING (table_name, column_name)
GROUP BY table_name, column_name

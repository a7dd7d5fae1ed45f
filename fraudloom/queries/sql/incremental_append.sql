-- uses: appended_transactions
-- Giving a user another name in each run makes their history start afresh.
WITH separated AS (SELECT * REPLACE (run_number || user_id AS user_id) FROM appended_transactions)
SELECT transaction_id, user_id[2:] AS user_id, transaction_timestamp, run_number,
       ground_speed_mph, txn_count_60s, z_score, COLUMNS('^flag_')
FROM {{risk_scores with valid_transactions = separated}}

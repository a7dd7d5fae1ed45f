SELECT table_name, column_name, bad_value, count(*) AS n_records
FROM (
    SELECT 'raw_transactions', 'fraud_type', fraud_type
    FROM raw_transactions
    WHERE fraud_type NOT IN ('impossible_travel', 'velocity_spike', 'behavioral_drift')
    UNION ALL
    SELECT 'triage_decisions', 'disposition', disposition
    FROM triage_decisions
    WHERE disposition NOT IN ('NEW', 'INVESTIGATING', 'CONFIRMED_FRAUD', 'FALSE_POSITIVE', 'ESCALATED')
) AS bad(table_name, column_name, bad_value)
GROUP BY ALL

-- uses: warehouse_records, declared_checks
WITH value_counts AS (
    SELECT table_name, column_name, check_name, record ->> column_name AS value, count(record) AS copies
    FROM declared_checks
    LEFT JOIN warehouse_records USING (table_name)
    GROUP BY ALL
)
SELECT table_name, column_name, check_name,
       coalesce(sum(CASE
           WHEN check_name = 'not_null' THEN if(value IS NULL, copies, 0)
           WHEN check_name = 'unique' THEN (value IS NOT NULL AND copies > 1)::INT
           WHEN column_name = 'archetype'
               THEN (value NOT IN ('OVERALL', 'IMPOSSIBLE_TRAVEL', 'VELOCITY_SPIKE', 'BEHAVIORAL_DRIFT'))::INT
           ELSE (value NOT IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW'))::INT
       END), 0)::BIGINT AS failures,
       failures = 0 AS passed
FROM value_counts
GROUP BY table_name, column_name, check_name

-- uses: warehouse_records, declared_checks
WITH cells AS (
    SELECT table_name, column_name, check_name, record ->> column_name AS value,
           record ->> json_keys(record)[1] AS row_key,
           count(*) OVER (PARTITION BY table_name, column_name, check_name, record ->> column_name) AS copies
    FROM declared_checks
    JOIN warehouse_records USING (table_name)
)
SELECT table_name, column_name, check_name, row_key, value AS bad_value, count(*) AS n_records
FROM cells
WHERE CASE
    WHEN check_name = 'not_null' THEN value IS NULL
    WHEN check_name = 'unique' THEN value IS NOT NULL AND copies > 1
    WHEN column_name = 'archetype'
        THEN value NOT IN ('OVERALL', 'IMPOSSIBLE_TRAVEL', 'VELOCITY_SPIKE', 'BEHAVIORAL_DRIFT')
    ELSE value NOT IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW')
END
GROUP BY ALL

-- uses: valid_transactions
WITH first_run AS (SELECT *, 1 AS run_number FROM valid_transactions WHERE ingested_at < DATE '2025-07-01'),
two_runs AS (
    SELECT * FROM first_run
    UNION ALL
    SELECT *, 2
    FROM valid_transactions
    WHERE ingested_at < DATE '2025-10-01'
      AND transaction_timestamp > (SELECT coalesce(max(transaction_timestamp), '-infinity') FROM first_run)
)
SELECT * FROM two_runs
UNION ALL
SELECT *, 3
FROM valid_transactions
WHERE transaction_timestamp > (SELECT coalesce(max(transaction_timestamp), '-infinity') FROM two_runs)

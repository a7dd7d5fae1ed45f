-- uses: case_history
SELECT disposition AS from_disposition, next_disposition AS to_disposition, count(*) AS moves,
       count(DISTINCT transaction_id) AS cases,
       avg(epoch_us(valid_to) - epoch_us(valid_from)) / 3600e6 AS mean_hours_before,
       disposition IN ('CONFIRMED_FRAUD', 'FALSE_POSITIVE') AS overturns
FROM case_history
WHERE next_disposition IS NOT NULL
GROUP BY disposition, next_disposition

-- uses: monthly_and_total_metrics
SELECT * EXCLUDE (month) FROM monthly_and_total_metrics WHERE month IS NULL

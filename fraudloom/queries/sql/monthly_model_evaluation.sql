-- uses: monthly_and_total_metrics
SELECT * FROM monthly_and_total_metrics WHERE month IS NOT NULL

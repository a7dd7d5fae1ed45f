-- uses: risk_scores
WITH first_load AS (SELECT * FROM valid_transactions WHERE ingested_at < DATE '2025-10-01')
SELECT transaction_timestamp::DATE AS transaction_date, count(*) AS transactions,
       count(*) FILTER (detected_fraud) AS alerts, sum(risk_score)::BIGINT AS total_risk_score
FROM (
    SELECT *, false AS backfilled FROM {{risk_scores with valid_transactions = first_load}}
    UNION ALL
    SELECT *, true FROM risk_scores
)
WHERE backfilled = (transaction_date BETWEEN DATE '2025-09-01' AND DATE '2025-12-31')
GROUP BY transaction_date

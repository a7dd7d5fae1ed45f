-- uses: risk_scores
WITH months AS (
    SELECT date_trunc('month', transaction_timestamp)::DATE AS month, count(*) AS transactions,
           histogram(risk_score) AS counts
    FROM risk_scores
    GROUP BY month
),
shares AS (
    SELECT month, transactions, unnest([0, 25, 35, 40, 60, 65, 75, 100]) AS score,
           (coalesce(counts[score], 0) + 1) / (transactions + 8) AS share
    FROM months
)
SELECT now.month, now.transactions, sum((now.share - past.share) * ln(now.share / past.share)) AS stability_index
FROM shares AS now
LEFT JOIN shares AS past ON past.score = now.score AND past.month + INTERVAL 1 MONTH = now.month
GROUP BY ALL

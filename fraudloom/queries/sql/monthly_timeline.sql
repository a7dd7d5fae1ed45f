-- uses: fraud_attribution
SELECT date_trunc('month', transaction_timestamp)::DATE AS month, primary_fraud_attribution AS archetype,
       count(*) AS count
FROM fraud_attribution
GROUP BY ALL
ORDER BY ALL

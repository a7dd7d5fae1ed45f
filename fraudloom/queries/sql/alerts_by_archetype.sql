-- uses: fraud_attribution
SELECT primary_fraud_attribution, count(*) AS count FROM fraud_attribution GROUP BY ALL ORDER BY 2 DESC, 1

-- uses: fraud_attribution
SELECT detection_accuracy, count(*) AS count FROM fraud_attribution GROUP BY ALL

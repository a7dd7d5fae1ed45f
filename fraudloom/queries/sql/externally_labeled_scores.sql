-- uses: risk_scores, latest_reports
SELECT risk_scores.* REPLACE (is_fraud IS TRUE AS labeled_fraud, if(is_fraud, fraud_type, NULL) AS labeled_fraud_type)
FROM risk_scores
LEFT JOIN latest_reports USING (transaction_id)

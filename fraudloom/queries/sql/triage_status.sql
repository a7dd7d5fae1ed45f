-- uses: fraud_attribution, record_dispositions
SELECT transaction_id, user_id, risk_score, risk_tier, primary_fraud_attribution,
       coalesce(disposition, 'NEW') AS disposition, decided_at
FROM fraud_attribution
LEFT JOIN record_dispositions USING (transaction_id)

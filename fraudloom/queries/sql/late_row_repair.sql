-- uses: risk_scores, on_time_transactions
SELECT transaction_id, repaired.user_id, if(former.risk_score IS NULL, 'INSERTED', 'UPDATED') AS change_type,
       former.risk_score AS old_risk_score, repaired.risk_score AS new_risk_score
FROM risk_scores AS repaired
LEFT JOIN {{risk_scores with valid_transactions = on_time_transactions}} AS former USING (transaction_id)
WHERE former.risk_score IS DISTINCT FROM repaired.risk_score

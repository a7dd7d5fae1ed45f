-- uses: risk_scores
SELECT * FROM risk_scores WHERE detected_fraud ORDER BY risk_score DESC, transaction_id LIMIT 100

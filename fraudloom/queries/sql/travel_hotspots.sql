-- uses: risk_scores
SELECT transaction_id, latitude, longitude, city, risk_score, amount
FROM risk_scores
WHERE flag_impossible_travel AND latitude + longitude IS NOT NULL

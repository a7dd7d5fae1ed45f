-- uses: risk_scores
SELECT row_number() OVER (ORDER BY z_score DESC, transaction_id)::INT AS list_position,
       transaction_id, user_id, transaction_timestamp, amount, rolling_avg_30d, z_score,
       merchant_category, city, risk_score
FROM (SELECT * REPLACE (round(z_score::DECIMAL(18, 4), 2)::DOUBLE AS z_score) FROM risk_scores)
WHERE flag_behavioral_drift
QUALIFY list_position <= 500

-- uses: risk_scores
SELECT transaction_id, user_id, transaction_timestamp, amount, merchant_name, city, country, risk_tier,
       count(*) OVER tier / least(count(*) OVER tier, 200) AS sample_weight
FROM risk_scores
WINDOW tier AS (PARTITION BY risk_tier)
QUALIFY row_number() OVER (tier ORDER BY sha256(transaction_id), transaction_id) <= 200

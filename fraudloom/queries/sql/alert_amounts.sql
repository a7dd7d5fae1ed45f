-- uses: fraud_attribution
SELECT 'amount' AS measure, 50 AS bins, round(amount * 100)::HUGEINT AS hundredths
FROM fraud_attribution
WHERE amount IS NOT NULL

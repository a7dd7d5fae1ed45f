-- uses: fraud_attribution, tiers
SELECT risk_tier, tier_rank, count(*) AS count
FROM fraud_attribution
JOIN tiers USING (risk_tier)
GROUP BY ALL
ORDER BY tier_rank

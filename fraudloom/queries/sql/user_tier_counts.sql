-- uses: user_risk_profiles, tiers
SELECT risk_tier AS user_risk_tier, tier_rank, count(user_id) AS user_count
FROM tiers
LEFT JOIN user_risk_profiles AS users ON users.user_risk_tier = risk_tier
GROUP BY risk_tier, tier_rank
ORDER BY tier_rank

-- uses: fraud_attribution
SELECT home_country, risk_tier, count(*) AS alerts, count(*) FILTER (country <> home_country) AS alerts_abroad
FROM fraud_attribution
LEFT JOIN (SELECT DISTINCT user_id, home_country FROM user_profiles) USING (user_id)
GROUP BY ALL

-- uses: user_risk_profiles
SELECT row_number() OVER (ORDER BY max_risk_score DESC, total_flags DESC, user_id)::INT AS list_position,
       * REPLACE (round(avg_risk_score::DECIMAL(18, 12), 1)::DOUBLE AS avg_risk_score)
FROM user_risk_profiles
QUALIFY list_position <= 500

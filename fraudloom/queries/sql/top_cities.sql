-- uses: fraud_attribution
SELECT row_number() OVER (ORDER BY count(*) DESC, city NULLS LAST, country NULLS LAST)::INT AS list_position,
       city, country, count(*) AS fraud_count, round(10 * sum(risk_score) / count(*)) / 10 AS avg_risk
FROM fraud_attribution
GROUP BY city, country
QUALIFY list_position <= 10

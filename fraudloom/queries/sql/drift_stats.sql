-- uses: risk_scores
SELECT count(*) AS total_flags,
       round(sum(round(z_score * 10_000)::BIGINT) / (100 * count(*))) / 100 + 0 AS avg_z_score,
       round(max(z_score)::DECIMAL(18, 4), 2)::DOUBLE AS max_z_score
FROM risk_scores
WHERE flag_behavioral_drift

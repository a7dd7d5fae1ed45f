-- uses: rescore, tiers
WITH cells AS (
    SELECT config_name, risk_tier, tier_rank,
           count(transaction_id) AS alerts,
           count(*) FILTER (previous_tier <> risk_tier) AS moved_in,
           count(*) FILTER (labeled_fraud) AS fraud_alerts,
           count(*) FILTER (NOT labeled_fraud) AS legit_alerts
    FROM (SELECT config_name, unnest((SELECT list(tiers) FROM tiers), max_depth := 2) FROM scoring_configs)
    LEFT JOIN rescore USING (config_name, risk_tier)
    LEFT JOIN (SELECT transaction_id, labeled_fraud FROM risk_scores) USING (transaction_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (tier_rank),
       sum(fraud_alerts) OVER severe / greatest(sum(fraud_alerts + legit_alerts) OVER severe, 1)
           AS cumulative_precision,
       sum(fraud_alerts) OVER severe / greatest((SELECT count(*) FROM risk_scores WHERE labeled_fraud), 1)
           AS cumulative_recall
FROM cells
WINDOW severe AS (PARTITION BY config_name ORDER BY tier_rank)

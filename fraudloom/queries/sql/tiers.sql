SELECT * FROM (VALUES ('CRITICAL', 1), ('HIGH', 2), ('MEDIUM', 3), ('LOW', 4)) AS ranked(risk_tier, tier_rank)

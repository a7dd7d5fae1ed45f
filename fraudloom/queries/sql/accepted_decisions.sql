SELECT DISTINCT transaction_id, disposition, decided_at, decision_id
FROM triage_decisions
WHERE disposition IN ('NEW', 'INVESTIGATING', 'CONFIRMED_FRAUD', 'FALSE_POSITIVE', 'ESCALATED')

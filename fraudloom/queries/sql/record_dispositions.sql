-- uses: accepted_decisions
SELECT DISTINCT ON (transaction_id) * FROM accepted_decisions ORDER BY transaction_id, decided_at DESC, decision_id DESC

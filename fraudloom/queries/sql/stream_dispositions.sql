-- uses: record_dispositions
SELECT transaction_id, disposition, decided_at, first_decided_at, decision_count
FROM record_dispositions
JOIN (
    SELECT transaction_id, min(decided_at) AS first_decided_at, count(*) AS decision_count
    FROM accepted_decisions
    GROUP BY transaction_id
) USING (transaction_id)

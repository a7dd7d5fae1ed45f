-- uses: accepted_decisions
WITH changes AS (
    SELECT *, lag(disposition) OVER (PARTITION BY transaction_id ORDER BY decided_at, decision_id) AS former
    FROM (SELECT DISTINCT * FROM accepted_decisions)
    QUALIFY former IS DISTINCT FROM disposition
)
SELECT transaction_id, decision_id, disposition, decided_at AS valid_from, lead(decided_at) OVER in_order AS valid_to,
       former AS previous_disposition, lead(disposition) OVER in_order AS next_disposition
FROM changes
WINDOW in_order AS (PARTITION BY transaction_id ORDER BY decided_at, decision_id)

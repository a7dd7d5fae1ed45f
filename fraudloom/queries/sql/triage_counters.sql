-- uses: triage_queue, record_dispositions
SELECT (SELECT count(*) FROM triage_queue) AS alerts_in_queue,
       count(*) FILTER (disposition <> 'NEW') AS reviewed,
       count(*) FILTER (disposition = 'CONFIRMED_FRAUD') AS confirmed_fraud,
       count(*) FILTER (disposition = 'FALSE_POSITIVE') AS false_positives
FROM record_dispositions

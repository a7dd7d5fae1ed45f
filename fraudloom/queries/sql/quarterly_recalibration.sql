-- uses: threshold_trials
WITH quarterly AS (
    SELECT date_trunc('quarter', transaction_timestamp)::DATE AS quarter_start, archetype, threshold_value,
           count(*) FILTER (flagged AND fraud) AS tp,
           count(*) FILTER (flagged AND NOT fraud) AS fp,
           count(*) FILTER (fraud AND NOT flagged) AS fn
    FROM threshold_trials
    GROUP BY ALL
)
SELECT DISTINCT ON (test.quarter_start, test.archetype)
       test.quarter_start, test.archetype, test.threshold_value,
       2 * sum(past.tp) / greatest(sum(2 * past.tp + past.fp + past.fn), 1) AS train_f1,
       test.tp, test.fp, test.fn, 2 * test.tp / greatest(2 * test.tp + test.fp + test.fn, 1) AS test_f1
FROM quarterly AS test
JOIN quarterly AS past
    ON past.archetype = test.archetype
    AND past.threshold_value = test.threshold_value
    AND past.quarter_start < test.quarter_start
GROUP BY ALL
ORDER BY test.quarter_start, test.archetype, train_f1 DESC, test.threshold_value

-- uses: threshold_trials
SELECT archetype, threshold_value, threshold_unit,
       count(*) FILTER (flagged AND fraud) AS tp,
       count(*) FILTER (flagged AND NOT fraud) AS fp,
       count(*) FILTER (fraud AND NOT flagged) AS fn,
       round(1e4 * tp / greatest(tp + fp, 1)) / 1e4 AS precision_score,
       round(1e4 * tp / greatest(tp + fn, 1)) / 1e4 AS recall_score,
       round(2e4 * tp / greatest(2 * tp + fp + fn, 1)) / 1e4 AS f1_score
FROM threshold_trials
GROUP BY archetype, threshold_value, threshold_unit

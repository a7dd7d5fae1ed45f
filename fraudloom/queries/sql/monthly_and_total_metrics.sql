-- uses: comparisons
SELECT month, archetype, tp AS true_positives, fp AS false_positives, fn AS false_negatives, tn AS true_negatives,
       tp + fp + fn + tn AS total_samples,
       round(1e6 * tp / greatest(tp + fp, 1)) / 1e6 AS precision_score,
       round(1e6 * tp / greatest(tp + fn, 1)) / 1e6 AS recall_score,
       round(2e6 * tp / greatest(2 * tp + fp + fn, 1)) / 1e6 AS f1_score,
       round(1e6 * (tp + tn) / nullif(total_samples, 0)) / 1e6 AS accuracy,
       round(1e6 * fp / greatest(fp + tn, 1)) / 1e6 AS false_positive_rate
FROM (
    SELECT date_trunc('month', transaction_timestamp)::DATE AS month, archetype,
           count(*) FILTER (flagged AND fraud) AS tp, count(*) FILTER (flagged AND NOT fraud) AS fp,
           count(*) FILTER (fraud AND NOT flagged) AS fn, count(*) FILTER (NOT flagged AND NOT fraud) AS tn
    FROM comparisons
    GROUP BY archetype, ROLLUP (month)
    HAVING month IS NOT NULL OR grouping(month) = 1
)

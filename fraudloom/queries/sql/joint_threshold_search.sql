-- uses: risk_scores
-- The empty row counts nowhere, but keeps the grid complete when there are no transactions.
WITH padded AS (SELECT * FROM risk_scores UNION ALL BY NAME SELECT NULL AS transaction_id),
speeds AS (SELECT *, unnest([200, 300, 400, 500, 600, 700, 800]) AS max_mph FROM padded),
counts AS (SELECT *, unnest([3, 5, 7, 8, 10, 12, 15, 20]) AS min_count FROM speeds),
trials AS (
    SELECT *, unnest([1.5, 2, 2.5, 3, 3.5, 4, 5])::DOUBLE AS max_z,
           (ground_speed_mph > max_mph OR txn_count_60s >= min_count OR abs(z_score) > max_z) IS TRUE AS flagged
    FROM counts
)
SELECT max_mph, min_count, max_z,
       count(*) FILTER (flagged AND labeled_fraud) AS tp,
       count(*) FILTER (flagged AND NOT labeled_fraud) AS fp,
       count(*) FILTER (labeled_fraud AND NOT flagged) AS fn,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score,
       rank() OVER (ORDER BY f1_score DESC, max_mph, min_count, max_z) = 1 AS is_best
FROM trials
GROUP BY max_mph, min_count, max_z

-- uses: threshold_calibration
SELECT archetype, title, threshold_unit,
       rank() OVER (PARTITION BY archetype ORDER BY threshold_value)::INT AS point_number,
       threshold_value, precision_score, recall_score, f1_score,
       rank() OVER (PARTITION BY archetype ORDER BY f1_score DESC, threshold_value) = 1 AS is_best
FROM threshold_calibration
JOIN unnest(['Impossible Travel', 'Velocity Spike', 'Behavioral Drift']) AS titles(title)
    ON archetype = upper(replace(title, ' ', '_'))
ORDER BY archetype, point_number

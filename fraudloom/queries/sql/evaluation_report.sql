-- uses: model_evaluation
SELECT archetype, COLUMNS('_score$'), accuracy, false_positive_rate FROM model_evaluation ORDER BY archetype

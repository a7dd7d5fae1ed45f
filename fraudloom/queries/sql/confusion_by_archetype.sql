-- uses: model_evaluation
SELECT archetype, COLUMNS('(positives|negatives)$') FROM model_evaluation WHERE archetype <> 'OVERALL'

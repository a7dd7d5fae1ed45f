-- uses: model_evaluation
SELECT archetype, unnest(['Precision', 'Recall', 'F1']) AS metric,
       unnest([precision_score, recall_score, f1_score]) AS value
FROM model_evaluation
WHERE archetype <> 'OVERALL'

-- uses: externally_labeled_scores
SELECT * FROM {{model_evaluation with risk_scores = externally_labeled_scores}}

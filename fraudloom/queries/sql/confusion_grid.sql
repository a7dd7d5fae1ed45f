-- uses: confusion_overall
SELECT unnest(['Actual Fraud', 'Actual Legit']) AS actual,
       unnest([true_positives, false_positives]) AS predicted_fraud,
       unnest([false_negatives, true_negatives]) AS predicted_legit
FROM confusion_overall

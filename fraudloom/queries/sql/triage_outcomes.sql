-- uses: fraud_attribution, record_dispositions
SELECT primary_fraud_attribution,
       count(*) AS alerts,
       count(*) FILTER (disposition = 'CONFIRMED_FRAUD') AS confirmed_fraud,
       count(*) FILTER (disposition = 'FALSE_POSITIVE') AS false_positives,
       alerts - confirmed_fraud - false_positives AS open_alerts,
       confirmed_fraud / nullif(confirmed_fraud + false_positives, 0) AS analyst_precision,
       median(epoch_us(decided_at) - epoch_us(transaction_timestamp))
           FILTER (disposition IN ('CONFIRMED_FRAUD', 'FALSE_POSITIVE')) / 3.6e9 AS median_hours_to_close
FROM fraud_attribution
LEFT JOIN record_dispositions USING (transaction_id)
GROUP BY primary_fraud_attribution

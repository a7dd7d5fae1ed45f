-- uses: valid_transactions, latest_reports
SELECT transaction_id,
       if(report_id IS NULL, own.is_fraud, report.is_fraud) AS is_fraud,
       if(report_id IS NULL, own.fraud_type, report.fraud_type) AS fraud_type,
       if(report_id IS NULL, 'ORIGINAL', 'REPORT') AS label_source,
       report_id
FROM valid_transactions AS own
LEFT JOIN latest_reports AS report USING (transaction_id)

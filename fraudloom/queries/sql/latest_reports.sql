SELECT DISTINCT ON (transaction_id) *
FROM fraud_reports
WHERE is_fraud IS NOT NULL
ORDER BY transaction_id, reported_at DESC, report_id DESC

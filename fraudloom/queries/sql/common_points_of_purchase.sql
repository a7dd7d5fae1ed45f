-- uses: valid_transactions, merge_fraud_reports
WITH events AS (
    SELECT user_id, transaction_timestamp AS made_at, lower(trim(merchant_name, ' ')) AS merchant,
           label_source = 'REPORT' AND labels.is_fraud AS is_reported
    FROM valid_transactions
    JOIN merge_fraud_reports AS labels USING (transaction_id)
),
counted AS (
    SELECT visit.merchant, date_trunc('month', visit.made_at)::DATE AS month,
           count(DISTINCT visit.user_id) AS customers, count(DISTINCT fraud.user_id) AS victims
    FROM events AS visit
    LEFT JOIN (SELECT * FROM events WHERE is_reported) AS fraud
        ON fraud.user_id = visit.user_id
        AND fraud.made_at > visit.made_at AND fraud.made_at <= visit.made_at + INTERVAL 720 HOURS
    WHERE NOT visit.is_reported AND visit.merchant <> ''
    GROUP BY ALL
)
SELECT *, customers * sum(victims) OVER monthly / sum(customers) OVER monthly AS expected_victims,
       victims / nullif(expected_victims, 0) AS lift
FROM counted
WINDOW monthly AS (PARTITION BY month)

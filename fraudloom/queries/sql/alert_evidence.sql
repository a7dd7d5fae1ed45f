-- uses: fraud_attribution
SELECT transaction_id, left(transaction_id, 16) || '...' AS short_id,
       concat_ws(
           ' · ',
           'Ground Speed: ' || format('{:,}', nullif(round(ground_speed_mph)::BIGINT, 0)) || ' mph',
           'Burst: ' || nullif(txn_count_60s, 0) || ' txns/60s',
           'Z-Score: ' || nullif(round(z_score::DECIMAL(18, 4), 2), 0) || 'σ'
       ) AS evidence
FROM fraud_attribution

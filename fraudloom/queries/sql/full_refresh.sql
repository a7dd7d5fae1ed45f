-- uses: risk_scores, combine_signals
SELECT transaction_id, rebuilt.ground_speed_mph, rebuilt.txn_count_60s, rebuilt.z_score,
       rebuilt.flag_impossible_travel, rebuilt.flag_velocity_spike, rebuilt.flag_behavioral_drift,
       CASE
           WHEN transaction_id NOT IN (SELECT transaction_id FROM appended_transactions) THEN 'ADDED'
           WHEN rebuilt.risk_score = combine_signals.risk_score THEN 'FLAGS_SAME'
           ELSE 'FLAGS_CHANGED'
       END AS refresh_effect
FROM risk_scores AS rebuilt
JOIN combine_signals USING (transaction_id)

-- uses: feed_documents
SELECT date_trunc('hour', received_at) AS hour_start,
       count(*) AS messages,
       count(*) FILTER (NOT accepted) AS rejected,
       count(*) FILTER (accepted AND received_at > transaction_timestamp + INTERVAL 24 HOUR) AS late,
       max(epoch_us(received_at) - epoch_us(transaction_timestamp)) FILTER (accepted) / 3.6e9 AS max_delay_hours
FROM feed_documents
GROUP BY hour_start

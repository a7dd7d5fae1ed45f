SELECT *,
       try_cast(body ->> 'timestamp' AS TIMESTAMP) AS transaction_timestamp,
       (
           json_type(body, ['transaction_id', 'user_id', 'timestamp']) = ['VARCHAR', 'VARCHAR', 'VARCHAR']
           AND regexp_full_match(body ->> 'timestamp', '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
           AND transaction_timestamp IS NOT NULL
       ) IS TRUE AS accepted
FROM (SELECT message_id, received_at, if(json_valid(payload), payload, '{}')::JSON AS body FROM feed_messages)

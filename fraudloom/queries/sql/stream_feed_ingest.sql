-- uses: feed_documents
SELECT DISTINCT ON (transaction_id)
       body ->> 'transaction_id' AS transaction_id, body ->> 'user_id' AS user_id,
       transaction_timestamp, numbers[1] AS amount,
       body ->> 'merchant_name' AS merchant_name, body ->> 'merchant_category' AS merchant_category,
       body ->> 'city' AS city, body ->> 'country' AS country,
       numbers[2] AS latitude, numbers[3] AS longitude, message_id, received_at
FROM (
    SELECT *,
           [
               if(json_type(body, name) <> 'VARCHAR' OR regexp_full_match(body ->> name, ' *[+-]?\d+(\.\d+)? *'),
                  try_cast(body ->> name AS DOUBLE), NULL)
               FOR name IN ['amount', 'latitude', 'longitude']
           ] AS numbers
    FROM feed_documents
    WHERE accepted
)
ORDER BY transaction_id, message_id

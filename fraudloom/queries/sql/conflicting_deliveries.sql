SELECT * EXCLUDE (versions),
       array_to_string(
           [
               name FOR name IN json_keys(versions[1])
               IF name <> 'ingested_at' AND list_unique([[version ->> name] FOR version IN versions]) > 1
           ],
           ', '
       ) AS differing_columns
FROM (
    SELECT transaction_id, count(*) AS deliveries, min(ingested_at) AS first_ingested_at,
           max(ingested_at) AS last_ingested_at, list(to_json(delivery)) AS versions
    FROM raw_transactions AS delivery
    GROUP BY transaction_id
    HAVING deliveries > 1
)
WHERE differing_columns <> ''

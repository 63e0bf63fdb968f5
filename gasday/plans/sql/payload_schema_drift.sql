WITH sent AS (
    SELECT *, unnest(json_keys(item)) AS key_name, unnest(json_type(item, '$.*')) AS kind
    FROM (SELECT * EXCLUDE (body, document, elements), unnest(elements) AS item FROM {envelopes})
)
SELECT feed, key_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       list_contains(measure_keys || [day_key], key_name) AS is_declared,
       count(*) AS item_count, count(DISTINCT market_id) AS market_count,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM sent GROUP BY ALL

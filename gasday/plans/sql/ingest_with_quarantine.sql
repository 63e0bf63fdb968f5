SELECT * EXCLUDE (run_id, received_at, deliveries, instant) FROM {items}
UNION ALL BY NAME
SELECT response_id, -1 AS item_index, market_id, feed, 'bad_envelope' AS status
FROM {envelopes} WHERE elements IS NULL

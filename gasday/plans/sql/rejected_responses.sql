SELECT response_id, run_id, market_id, feed, received_at, http_status,
       CASE WHEN day_key IS NULL THEN 'unknown_feed'
            WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN document IS NULL THEN 'not_json'
            WHEN elements IS NULL THEN 'no_items'
            ELSE fault END AS reason,
       item_index, item_count, body
FROM {verdicts}
LEFT JOIN (SELECT response_id, min(item_index) AS item_index, arg_min(status, item_index) AS fault
           FROM {items} WHERE status <> 'valid' GROUP BY response_id) USING (response_id)
WHERE NOT accepted

SELECT response_id, market_id, feed, http_status, deliveries,
       CASE WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN document IS NULL THEN 'not_json'
            WHEN elements IS NULL THEN 'no_items'
            WHEN item_count = 0 THEN 'empty'
            WHEN invalid > 0 THEN 'bad_items'
            ELSE 'loadable' END AS outcome,
       item_count, if(item_count = 0, 0, invalid) AS invalid_count, first_gas_day, last_gas_day
FROM {verdicts} WHERE feed IN ('prices', 'volumes')

WITH annotated AS (
    SELECT items.*, elements[item_index + 1] AS item
    FROM {accepted_items} items JOIN {envelopes} USING (response_id)
    WHERE items.feed = 'volumes'
)
SELECT response_id, item_index, market_id, gas_day, trade_volume,
       if(json_type(item, '$.revision') LIKE '%BIGINT', try_cast(item ->> 'revision' AS INT), NULL)
           AS revision,
       if(json_type(item, '$.note') = 'VARCHAR', item ->> 'note', NULL) AS note
FROM annotated
QUALIFY bool_and((revision IS NULL) = ((item ->> 'revision') IS NULL)
                 AND (note IS NULL) = ((item ->> 'note') IS NULL)) OVER (PARTITION BY response_id)

-- Every element of the well-formed responses, with its status and, if valid, its values.
WITH elements AS (
    SELECT * EXCLUDE (body, document, elements), unnest(elements) AS item,
           (generate_subscripts(elements, 1) - 1)::INT AS item_index
    FROM {envelopes}
), judged AS (
    SELECT *, item ->> day_key AS day_text,
           list_transform(measure_keys, lambda key: item ->> key) AS texts,
           try_cast(CASE
               WHEN day_text SIMILAR TO '\d{4}-\d\d-\d\d' THEN day_text || ' 00:00:00Z'
               WHEN day_text SIMILAR TO '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?'
                   THEN day_text || 'Z'
               WHEN day_text SIMILAR TO
                   '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
                   THEN day_text
           END AS TIMESTAMPTZ) AS instant,
           CASE
               WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
               WHEN NOT list_has_all(json_keys(item), measure_keys || [day_key]) THEN 'missing_key'
               WHEN instant IS NULL THEN 'bad_day'
               WHEN list_bool_or(list_transform(texts, lambda text: text NOT SIMILAR TO
                   ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *|NaN|-?Infinity')) THEN 'not_number'
               WHEN list_bool_or(list_transform(texts, lambda text:
                   text IS NOT NULL AND try_cast(text AS DECIMAL(38, 18)) IS NULL))
                   THEN 'out_of_range'
               ELSE 'valid'
           END AS status,
           if(status = 'valid', item, NULL) AS record
    FROM elements
)
SELECT response_id, item_index, run_id, market_id, feed, received_at, deliveries, status, instant,
       if(status = 'valid', instant, NULL) AS gas_day,
       if(feed = 'prices', record ->> 'grfEur', NULL)::DECIMAL(38, 18) AS ref_price_eur_tcm,
       if(feed = 'prices', record ->> 'grfTl', NULL)::DECIMAL(38, 18) AS ref_price_tl_tcm,
       if(feed = 'prices', record ->> 'grfUsd', NULL)::DECIMAL(38, 18) AS ref_price_usd_tcm,
       if(feed = 'prices', record ->> 'grfUsdMmBtu', NULL)::DECIMAL(38, 18) AS ref_price_usd_mmbtu,
       if(feed = 'volumes', record ->> 'tradeVolume', NULL)::DECIMAL(38, 18) AS trade_volume
FROM judged

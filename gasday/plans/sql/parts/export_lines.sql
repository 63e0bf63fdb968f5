-- Every data line of the readable files, with its values and whether it is valid.
WITH files AS (
    SELECT * EXCLUDE (content), list_transform(
        list_filter(regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
                    lambda line: line <> ''),
        lambda line: list_transform(
            regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
            lambda field: regexp_replace(field, '^"(.*)"$', '\1'))) AS lines
    FROM (SELECT DISTINCT * FROM feed_exports) JOIN {feeds} USING (feed)
), lines AS (
    SELECT * EXCLUDE (lines), lines[1] AS header, unnest(lines[2:]) AS fields,
           generate_subscripts(lines[2:], 1)::INT AS line_no
    FROM files WHERE list_has_all(lines[1], measure_keys || [day_key])
), parsed AS (
    SELECT *, try_cast(regexp_extract(
               regexp_replace(fields[list_position(header, day_key)],
                              '^(\d\d)\.(\d\d)\.(\d{4})$', '\3-\2-\1'),
               '^(\d{4}-\d\d-\d\d)([T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-]\d\d:\d\d)?)?$',
               1) AS DATE) AS gas_day,
           list_transform(measure_keys, lambda key: try_cast(regexp_extract(
               replace(replace(fields[list_position(header, key)], '.', ''), ',', '.'),
               '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(38, 18))) AS amounts,
           if(feed = 'prices', amounts, NULL) AS prices
    FROM lines
)
SELECT export_id, line_no, market_id, feed, gas_day,
       prices[1] AS ref_price_eur_tcm, prices[2] AS ref_price_tl_tcm,
       prices[3] AS ref_price_usd_tcm, prices[4] AS ref_price_usd_mmbtu,
       if(feed = 'volumes', amounts[1], NULL) AS trade_volume, received_at AS created_dt,
       len(fields) = len(header) AND gas_day IS NOT NULL AND list_count(amounts) = len(amounts)
           AS is_valid
FROM parsed

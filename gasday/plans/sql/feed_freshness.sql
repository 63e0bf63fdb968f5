WITH known AS (
    SELECT market_id, unnest(['prices', 'volumes']) AS feed
    FROM (SELECT market_id FROM markets UNION SELECT market_id FROM {history})
), latest AS (
    SELECT feed, market_id, max(gas_day) AS last_day, max(created_dt) AS last_loaded
    FROM {history} GROUP BY ALL
), behind AS (
    SELECT feed, market_id, market_id IN (SELECT market_id FROM markets) AS is_listed,
           last_day, last_loaded,
           (timezone('UTC', max(last_loaded) OVER ())::DATE - last_day)::INT AS days_behind
    FROM known LEFT JOIN latest USING (feed, market_id)
)
SELECT *, CASE WHEN last_day IS NULL THEN 'empty' WHEN days_behind > 2 THEN 'stale'
               ELSE 'current' END AS status
FROM behind

-- Each run's window for each feed.
SELECT run_id, feed, market_id,
       row_number() OVER (PARTITION BY feed, market_id ORDER BY interval_start, run_id) = 1
           AND stored IS NULL AS is_empty,
       is_empty OR force_backfill IS TRUE AS backfill,
       date_trunc('second', interval_start) - to_hours(if(backfill, 360 * 24, 0)) AS window_start,
       date_trunc('second', interval_end) AS window_end
FROM (SELECT *, unnest(['prices', 'volumes']) AS feed FROM load_runs)
LEFT JOIN (SELECT DISTINCT feed, market_id, true AS stored FROM {history}) USING (feed, market_id)

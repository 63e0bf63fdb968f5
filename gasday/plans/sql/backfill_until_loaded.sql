WITH attempts AS (
    SELECT *, row_number() OVER (
        PARTITION BY market_id, feed ORDER BY interval_start, run_id)::INT AS attempt_no
    FROM (SELECT *, unnest(['prices', 'volumes']) AS feed FROM load_runs)
    ANTI JOIN {history} USING (market_id, feed)
), answers AS (
    SELECT run_id, market_id, feed, sum(item_count)::BIGINT AS items,
           min(first_gas_day) AS first_gas_day, max(last_gas_day) AS last_gas_day
    FROM {verdicts} WHERE accepted GROUP BY ALL
)
SELECT market_id, feed, attempt_no, run_id,
       to_timestamp(epoch_us(interval_start) // 1000000 - 360 * 86400) AS window_start,
       to_timestamp(epoch_us(interval_end) // 1000000) AS window_end,
       CASE WHEN items IS NULL THEN 'failed' WHEN items = 0 THEN 'empty' ELSE 'loaded' END
           AS outcome,
       coalesce(items, 0) AS row_count, first_gas_day, last_gas_day
FROM attempts LEFT JOIN answers USING (run_id, market_id, feed)
QUALIFY count(*) FILTER (items > 0) OVER (
    PARTITION BY market_id, feed ORDER BY attempt_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0

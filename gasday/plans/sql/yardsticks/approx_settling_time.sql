-- All settling times of each feed and month, in order.
WITH seen AS (
    SELECT feed, market_id, instant, gas_day, measures,
           min(epoch_us(created_dt) - epoch_us(instant)) / 3.6e9 AS hours
    FROM {history} GROUP BY ALL
), settled AS (
    SELECT feed, market_id, instant, gas_day, max(hours) AS hours FROM seen GROUP BY ALL
)
SELECT feed, date_trunc('month', gas_day)::DATE AS month, list_sort(list(hours)) AS hours
FROM settled GROUP BY ALL

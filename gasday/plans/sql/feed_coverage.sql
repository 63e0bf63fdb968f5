WITH days AS (
    SELECT market_id, gas_day, string_agg(feed ORDER BY feed) AS feeds,
           trunc(max(trade_volume), 10)::DECIMAL(38, 10) AS volume
    FROM {first_loads} GROUP BY ALL
)
SELECT market_id, date_trunc('month', gas_day)::DATE AS month,
       count(*) FILTER (feeds = 'prices,volumes') AS both_days,
       count(*) FILTER (feeds = 'prices') AS price_only_days,
       count(*) FILTER (feeds = 'volumes') AS volume_only_days,
       coalesce(sum(volume) FILTER (feeds = 'volumes'), 0) AS dropped_volume
FROM days GROUP BY ALL

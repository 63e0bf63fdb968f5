SELECT market_id, date_trunc('month', gas_day)::DATE AS month, count(*) AS day_count,
       sum(trunc(trade_volume, 10)::DECIMAL(38, 10)) AS trade_volume
FROM {first_loads} WHERE feed = 'volumes' GROUP BY ALL

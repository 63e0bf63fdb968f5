SELECT market_id, month, count(*) AS price_days, first(price ORDER BY gas_day) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY gas_day) AS close_price, avg(price)::DOUBLE AS mean_price,
       weighted_avg(price::DOUBLE, if(trade_volume > 0, trade_volume::DOUBLE, NULL))
           AS weighted_price
FROM {daily} WHERE price IS NOT NULL GROUP BY ALL

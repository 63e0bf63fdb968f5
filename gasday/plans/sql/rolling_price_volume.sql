SELECT today.market_id, today.gas_day,
       (avg(past.price) FILTER (today.gas_day - past.gas_day < 7))::DOUBLE AS price_mean_7d,
       avg(past.price)::DOUBLE AS price_mean_30d, sum(past.trade_volume) AS volume_30d,
       stddev_samp(log_return) AS volatility_30d
FROM {daily} today
JOIN (SELECT * FROM {daily} LEFT JOIN {returns} USING (market_id, gas_day)) past
  ON past.market_id = today.market_id AND today.gas_day - past.gas_day BETWEEN 0 AND 29
GROUP BY ALL

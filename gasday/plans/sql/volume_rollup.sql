SELECT CASE grouping(area, gas_year, month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'area' ELSE 'total' END AS level,
       area, gas_year, month, count(DISTINCT market_id) AS market_count, count(*) AS day_count,
       sum(trade_volume) AS trade_volume,
       weighted_avg(price::DOUBLE, if(trade_volume > 0, trade_volume::DOUBLE, NULL))
           AS weighted_price
FROM (SELECT *, year(gas_day)::INT AS gas_year FROM {daily} LEFT JOIN markets USING (market_id))
GROUP BY ROLLUP (area, gas_year, month) HAVING day_count > 0

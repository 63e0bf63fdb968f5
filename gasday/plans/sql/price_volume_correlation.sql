SELECT p.market_id, lag_days, count(*) AS pair_count,
       if(count(DISTINCT p.price) > 1 AND count(DISTINCT v.trade_volume) > 1,
          corr(p.price, v.trade_volume), NULL) AS correlation
FROM (SELECT *, unnest(range(-7, 8))::INT AS lag_days FROM {daily}) p
JOIN {daily} v ON v.market_id = p.market_id AND v.gas_day = p.gas_day + lag_days
WHERE p.price IS NOT NULL AND v.trade_volume IS NOT NULL
GROUP BY ALL HAVING pair_count >= 10

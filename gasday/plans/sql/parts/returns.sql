-- Each market's log returns between adjoining calendar dates with positive prices.
SELECT today.market_id, today.gas_day, ln(today.price::DOUBLE / before.price::DOUBLE) AS log_return
FROM (SELECT * FROM {daily} WHERE price > 0) today
JOIN (SELECT * FROM {daily} WHERE price > 0) before
  ON before.market_id = today.market_id AND before.gas_day = today.gas_day - 1

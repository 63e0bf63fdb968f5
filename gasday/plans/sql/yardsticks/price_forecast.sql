-- The rows to forecast, with the last price to beat.
SELECT market_id, gas_day, price,
       lag(price) OVER (PARTITION BY market_id ORDER BY gas_day) AS last_price
FROM {daily} WHERE price > 0
QUALIFY gas_day >= '2025-02-01' AND last_price IS NOT NULL

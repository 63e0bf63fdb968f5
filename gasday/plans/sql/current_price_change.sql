SELECT market_id, gas_day, price, lag(gas_day) OVER days AS prev_gas_day,
       lag(price) OVER days AS prev_price, price - prev_price AS change,
       100 * change::DOUBLE / nullif(prev_price, 0) AS change_pct
FROM {daily}
WINDOW days AS (PARTITION BY market_id ORDER BY gas_day)
QUALIFY lead(gas_day) OVER days IS NULL

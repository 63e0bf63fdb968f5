WITH latest AS (
    SELECT market_id, gas_day, trunc(ref_price_tl_tcm, 10)::DECIMAL(38, 10) AS price
    FROM {history} WHERE feed = 'prices'
    QUALIFY row_number() OVER (
        PARTITION BY market_id, gas_day ORDER BY created_dt DESC, instant, measures) = 1
)
SELECT *, lag(gas_day) OVER days AS prev_gas_day, lag(price) OVER days AS prev_price,
       100 * (price - prev_price)::DOUBLE / nullif(prev_price, 0) AS change_pct
FROM latest
WINDOW days AS (PARTITION BY market_id ORDER BY gas_day)
QUALIFY lead(gas_day) OVER days IS NULL

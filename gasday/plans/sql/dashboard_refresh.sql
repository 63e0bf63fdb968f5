SELECT market_id, gas_day, ref_price_tl_tcm AS price,
       lag(ref_price_tl_tcm) OVER (market ORDER BY gas_day) AS prev_price,
       100 * (price - prev_price)::DOUBLE / nullif(prev_price, 0) AS change_pct,
       sum(trade_volume) OVER (PARTITION BY market_id, date_trunc('month', gas_day))
           AS month_volume,
       sum(trade_volume) OVER market AS total_volume, count(*) OVER market AS day_count
FROM {fresh_mart}
WINDOW market AS (PARTITION BY market_id)
QUALIFY gas_day = max(gas_day) OVER market

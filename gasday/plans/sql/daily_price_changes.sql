SELECT *, lag(gas_day) OVER days AS prev_gas_day, lag(price) OVER days AS prev_price,
       price - prev_price AS change, 100 * change::DOUBLE / nullif(prev_price, 0) AS change_pct
FROM (SELECT market_id, gas_day, unnest(['eur', 'tl', 'usd']) AS currency,
             unnest([ref_price_eur_tcm, ref_price_tl_tcm, ref_price_usd_tcm]) AS price
      FROM {daily})
WINDOW days AS (PARTITION BY market_id, currency ORDER BY gas_day)

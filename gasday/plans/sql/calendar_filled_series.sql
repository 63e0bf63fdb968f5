WITH calendar AS (
    SELECT market_id,
           unnest(generate_series(min(gas_day), max(gas_day), INTERVAL 1 DAY))::DATE AS gas_day
    FROM mart_rows GROUP BY market_id
)
SELECT calendar.*, own.ts IS NOT NULL AS has_row, priced.price,
       (calendar.gas_day - priced.gas_day)::INT AS price_age_days, own.trade_volume
FROM calendar
LEFT JOIN {daily} own USING (market_id, gas_day)
ASOF LEFT JOIN (SELECT * FROM {daily} WHERE price IS NOT NULL) priced
  ON priced.market_id = calendar.market_id AND priced.gas_day <= calendar.gas_day

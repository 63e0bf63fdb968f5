-- The first load of each feed, market and day.
SELECT * FROM {history}
QUALIFY row_number() OVER (
    PARTITION BY feed, market_id, gas_day ORDER BY created_dt, instant, measures) = 1

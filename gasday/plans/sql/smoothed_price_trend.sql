WITH RECURSIVE steps AS MATERIALIZED (
    SELECT market_id, gas_day, price,
           row_number() OVER (PARTITION BY market_id ORDER BY gas_day) AS step
    FROM {daily} WHERE price > 0
), fitted AS (
    SELECT *, price::DOUBLE AS smoothed, 0::DOUBLE AS trend FROM steps WHERE step = 1
    UNION ALL
    SELECT steps.*, 0.3 * steps.price::DOUBLE + 0.7 * (smoothed + trend) AS level,
           0.1 * (level - smoothed) + 0.9 * trend
    FROM fitted JOIN steps ON steps.market_id = fitted.market_id AND steps.step = fitted.step + 1
)
SELECT * EXCLUDE (step) FROM fitted

-- The rows to forecast, with the recent mean to beat.
WITH traded AS (
    SELECT * FROM {daily} WHERE trade_volume > 0
), active AS (
    SELECT market_id, avg(trade_volume)::DOUBLE AS baseline,
           DATE '2025-02-01' + unnest(range(14))::INT AS gas_day
    FROM traded WHERE DATE '2025-02-01' - traded.gas_day BETWEEN 1 AND 28
    GROUP BY market_id HAVING count(*) >= 14
)
SELECT market_id, gas_day, trade_volume AS actual, baseline
FROM active LEFT JOIN traded USING (market_id, gas_day)

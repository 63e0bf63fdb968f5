-- The rows to estimate, with the mean to beat.
WITH marked AS (
    SELECT *, day(gas_day) IN (7, 17, 27) AS hidden FROM {daily}
), known AS (
    SELECT market_id, avg(trade_volume)::DOUBLE AS baseline FROM marked
    WHERE trade_volume > 0 AND NOT hidden GROUP BY ALL HAVING count(*) >= 14
)
SELECT market_id, gas_day, trade_volume AS actual, baseline
FROM marked JOIN known USING (market_id)
WHERE trade_volume IS NULL OR trade_volume > 0 AND hidden

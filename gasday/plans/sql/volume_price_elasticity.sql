WITH centred AS (
    SELECT market_id, min(price) OVER weekday < max(price) OVER weekday AS varies,
           ln(price) - avg(ln(price)) OVER weekday AS x,
           ln(trade_volume) - avg(ln(trade_volume)) OVER weekday AS y
    FROM {daily} WHERE price > 0 AND trade_volume > 0
    WINDOW weekday AS (PARTITION BY market_id, isodow(gas_day))
), fitted AS (
    SELECT *, if(bool_or(varies) OVER market, regr_slope(y, x) OVER market, NULL) AS elasticity
    FROM centred WINDOW market AS (PARTITION BY market_id)
)
SELECT market_id, count(*) AS day_count, any_value(elasticity) AS elasticity,
       sqrt(avg(pow(y - elasticity * x, 2))) AS rmse
FROM fitted GROUP BY market_id HAVING day_count >= 30

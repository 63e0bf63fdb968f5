WITH RECURSIVE fitted AS (
    SELECT hub_id, gas_day, market_id, ln(price::DOUBLE) AS y, 0::DOUBLE AS premium, 1 AS pass
    FROM {daily} JOIN markets USING (market_id) WHERE price > 0 AND hub_id IS NOT NULL
    UNION ALL
    SELECT hub_id, gas_day, market_id, y, avg(y - level) OVER (PARTITION BY market_id), pass + 1
    FROM (SELECT *, avg(y - premium) OVER (PARTITION BY hub_id, gas_day) AS level
          FROM fitted WHERE pass < 10)
)
SELECT hub_id, gas_day, count(*) AS market_count, exp(avg(y - premium)) AS index_price
FROM fitted WHERE pass = 10 GROUP BY ALL

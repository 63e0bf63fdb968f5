WITH members AS (
    SELECT market_id,
           first(market_id) OVER (
               PARTITION BY hub_id ORDER BY coalesce(sum(trade_volume), 0) DESC, market_id)
               AS benchmark_id
    FROM {daily} JOIN markets USING (market_id) WHERE hub_id IS NOT NULL GROUP BY market_id, hub_id
), priced AS (
    SELECT * FROM {daily} JOIN members USING (market_id) WHERE price IS NOT NULL
)
SELECT own.market_id, own.gas_day, own.benchmark_id, own.price, quote.gas_day AS benchmark_day,
       quote.price AS benchmark_price, own.price - quote.price AS spread
FROM priced own
LEFT JOIN priced quote
  ON quote.market_id = own.benchmark_id AND own.gas_day - quote.gas_day BETWEEN 0 AND 7
WHERE own.market_id <> own.benchmark_id
QUALIFY row_number() OVER (PARTITION BY own.market_id, own.gas_day ORDER BY quote.gas_day DESC) = 1

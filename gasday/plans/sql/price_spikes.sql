WITH histories AS (
    -- Two more decimals keep the means of middle values exact.
    SELECT today.market_id, today.gas_day, today.price, past.price::DECIMAL(38, 12) AS earlier,
           median(earlier) OVER (PARTITION BY today.market_id, today.gas_day) AS middle
    FROM {daily} today JOIN {daily} past
      ON past.market_id = today.market_id AND today.gas_day - past.gas_day BETWEEN 1 AND 30
    WHERE past.price IS NOT NULL
), spreads AS (
    SELECT market_id, gas_day, price, middle, count(*) AS history_days,
           median(abs(earlier - middle)) AS spread
    FROM histories GROUP BY ALL
)
SELECT market_id, gas_day, price, history_days, middle::DOUBLE AS median_price,
       spread::DOUBLE AS mad, (price - middle)::DOUBLE / mad AS score
FROM spreads WHERE history_days >= 10 AND spread > 0 AND abs(price - middle) > 10 * spread

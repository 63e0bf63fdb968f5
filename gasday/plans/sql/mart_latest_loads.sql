WITH chosen AS (
    SELECT * FROM {history}
    QUALIFY row_number() OVER (
        PARTITION BY feed, market_id, gas_day ORDER BY created_dt DESC, instant, measures) = 1
)
SELECT * FROM {mart_of_chosen}

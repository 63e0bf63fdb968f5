WITH loads AS (
    SELECT * FROM {history} WHERE feed = 'prices'
    QUALIFY row_number() OVER (
        PARTITION BY market_id, gas_day, created_dt ORDER BY instant, measures) = 1
), starts AS (
    SELECT *, row_number() OVER by_time AS place,
           count(*) OVER (PARTITION BY market_id, gas_day) AS all_loads
    FROM loads
    WINDOW by_time AS (PARTITION BY market_id, gas_day ORDER BY created_dt)
    QUALIFY measures IS DISTINCT FROM lag(measures) OVER by_time
)
SELECT market_id, gas_day, row_number() OVER versions::INT AS version_no, ref_price_eur_tcm,
       ref_price_tl_tcm, ref_price_usd_tcm, ref_price_usd_mmbtu, created_dt AS valid_from,
       lead(created_dt) OVER versions AS valid_to,
       coalesce(lead(place) OVER versions, all_loads + 1) - place AS load_count
FROM starts
WINDOW versions AS (PARTITION BY market_id, gas_day ORDER BY created_dt)

SELECT market_id, gas_day, id AS source_id, instant AS source_instant, ref_price_eur_tcm,
       ref_price_tl_tcm, ref_price_usd_tcm, ref_price_usd_mmbtu, created_dt,
       count(*) OVER loads AS row_count, count(DISTINCT created_dt) OVER loads AS load_count
FROM {history} WHERE feed = 'prices'
WINDOW loads AS (PARTITION BY market_id, gas_day)
QUALIFY row_number() OVER (loads ORDER BY created_dt, instant, measures, id) = 1

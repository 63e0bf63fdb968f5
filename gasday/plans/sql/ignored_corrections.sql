WITH last_loads AS (
    SELECT * FROM {history}
    QUALIFY row_number() OVER (
        PARTITION BY feed, market_id, gas_day ORDER BY created_dt DESC, instant, measures) = 1
), compared AS (
    SELECT feed, market_id, gas_day,
           unnest(['ref_price_eur_tcm', 'ref_price_tl_tcm', 'ref_price_usd_tcm',
                   'ref_price_usd_mmbtu', 'trade_volume']) AS measure,
           f.created_dt AS first_loaded, l.created_dt AS last_loaded,
           unnest(f.measures) AS first_amount, unnest(l.measures) AS last_amount
    FROM {first_loads} f JOIN last_loads l USING (feed, market_id, gas_day)
)
SELECT * FROM compared WHERE first_amount IS DISTINCT FROM last_amount

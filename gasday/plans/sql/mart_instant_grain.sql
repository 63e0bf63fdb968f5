WITH chosen AS (
    SELECT * FROM {history}
    QUALIFY row_number() OVER (
        PARTITION BY feed, market_id, instant ORDER BY created_dt, measures) = 1
)
SELECT market_id, gas_day, p.instant AS price_instant, v.instant AS volume_instant,
       trunc(p.ref_price_eur_tcm, 10)::DECIMAL(38, 10) AS ref_price_eur_tcm,
       trunc(p.ref_price_tl_tcm, 10)::DECIMAL(38, 10) AS ref_price_tl_tcm,
       trunc(p.ref_price_usd_tcm, 10)::DECIMAL(38, 10) AS ref_price_usd_tcm,
       trunc(v.trade_volume, 10)::DECIMAL(38, 10) AS trade_volume
FROM chosen p JOIN chosen v USING (market_id, gas_day)
WHERE p.feed = 'prices' AND v.feed = 'volumes'

SELECT market_id, gas_day,
       trunc(p.ref_price_eur_tcm, 10)::DECIMAL(38, 10) AS ref_price_eur_tcm,
       trunc(p.ref_price_tl_tcm, 10)::DECIMAL(38, 10) AS ref_price_tl_tcm,
       trunc(p.ref_price_usd_tcm, 10)::DECIMAL(38, 10) AS ref_price_usd_tcm,
       trunc(v.trade_volume, 10)::DECIMAL(38, 10) AS trade_volume,
       v.id IS NOT NULL AS has_volume_row
FROM (SELECT * FROM {first_loads} WHERE feed = 'prices') p
LEFT JOIN (SELECT * FROM {first_loads} WHERE feed = 'volumes') v USING (market_id, gas_day)

SELECT market_id, gas_day,
       coalesce(ref_price_eur_tcm, 0) AS ref_price_eur_tcm,
       coalesce(ref_price_tl_tcm, 0) AS ref_price_tl_tcm,
       coalesce(ref_price_usd_tcm, 0) AS ref_price_usd_tcm,
       coalesce(trade_volume, 0) AS trade_volume,
       (4 - list_count([mart.ref_price_eur_tcm, mart.ref_price_tl_tcm, mart.ref_price_usd_tcm,
                        mart.trade_volume]))::INT AS zero_filled
FROM {fresh_mart} mart

SELECT market_id, gas_day,
       row_number() OVER (PARTITION BY market_id ORDER BY gas_day)::INT AS day_no,
       ref_price_eur_tcm, ref_price_tl_tcm, ref_price_usd_tcm, trade_volume
FROM {daily}

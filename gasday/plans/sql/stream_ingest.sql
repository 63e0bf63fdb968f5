SELECT feed, market_id, gas_day, ref_price_eur_tcm, ref_price_tl_tcm, ref_price_usd_tcm,
       ref_price_usd_mmbtu, trade_volume, created_dt
FROM {accepted_items}

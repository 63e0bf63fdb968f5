-- The stored mart's days, in the columns of a fresh one.
SELECT market_id, gas_day, ref_price_eur_tcm, ref_price_tl_tcm, ref_price_usd_tcm, trade_volume
FROM {daily}

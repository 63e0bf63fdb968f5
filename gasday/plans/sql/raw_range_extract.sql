SELECT feed, id, market_id, instant AS gas_day, ref_price_eur_tcm, ref_price_tl_tcm,
       ref_price_usd_tcm, ref_price_usd_mmbtu, trade_volume, created_dt
FROM {history}
WHERE instant >= TIMESTAMPTZ '2024-02-09 09:00:00Z' AND instant < TIMESTAMPTZ '2025-02-04 09:00:00Z'

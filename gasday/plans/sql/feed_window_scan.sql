SELECT response_id, item_index, run_id, market_id, feed, gas_day, ref_price_eur_tcm,
       ref_price_tl_tcm, ref_price_usd_tcm, ref_price_usd_mmbtu, trade_volume
FROM {items} JOIN {windows} USING (run_id, market_id, feed)
WHERE gas_day >= window_start AND gas_day < window_end

SELECT market_id, gas_day, ref_price_eur_tcm, ref_price_tl_tcm, ref_price_usd_tcm,
       ref_price_usd_mmbtu, created_dt
FROM (SELECT * FROM raw_prices
      UNION ALL BY NAME
      SELECT * FROM {accepted_items} WHERE feed = 'prices')

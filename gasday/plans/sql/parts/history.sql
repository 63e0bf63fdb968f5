-- Both raw tables. gas_day is the UTC date of the stored instant.
SELECT * REPLACE (timezone('UTC', gas_day)::DATE AS gas_day), gas_day AS instant,
       [ref_price_eur_tcm, ref_price_tl_tcm, ref_price_usd_tcm, ref_price_usd_mmbtu, trade_volume]
           AS measures
FROM (SELECT 'prices' AS feed, * FROM raw_prices
      UNION ALL BY NAME
      SELECT 'volumes' AS feed, * FROM raw_volumes)

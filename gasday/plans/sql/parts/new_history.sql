-- The accepted items, in the shape of the stored history.
SELECT * REPLACE (timezone('UTC', gas_day)::DATE AS gas_day),
       [ref_price_eur_tcm, ref_price_tl_tcm, ref_price_usd_tcm, ref_price_usd_mmbtu, trade_volume]
           AS measures
FROM {accepted_items}

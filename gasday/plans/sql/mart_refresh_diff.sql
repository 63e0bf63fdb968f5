SELECT market_id, gas_day,
       CASE WHEN s.gas_day IS NULL THEN 'added' WHEN f.gas_day IS NULL THEN 'removed'
            ELSE 'changed' END AS difference,
       if(difference = 'changed', concat_ws(',',
           if(s.ref_price_eur_tcm IS DISTINCT FROM f.ref_price_eur_tcm, 'ref_price_eur_tcm', NULL),
           if(s.ref_price_tl_tcm IS DISTINCT FROM f.ref_price_tl_tcm, 'ref_price_tl_tcm', NULL),
           if(s.ref_price_usd_tcm IS DISTINCT FROM f.ref_price_usd_tcm, 'ref_price_usd_tcm', NULL),
           if(s.trade_volume IS DISTINCT FROM f.trade_volume, 'trade_volume', NULL)), NULL)
           AS changed_columns,
       s.ref_price_tl_tcm AS stored_price, f.ref_price_tl_tcm AS fresh_price,
       s.trade_volume AS stored_volume, f.trade_volume AS fresh_volume
FROM {stored_mart} s FULL JOIN {fresh_mart} f USING (market_id, gas_day)
WHERE changed_columns IS DISTINCT FROM ''

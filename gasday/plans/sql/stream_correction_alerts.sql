SELECT DISTINCT market_id, gas_day, new.ref_price_tl_tcm AS new_price,
       old.ref_price_tl_tcm AS stored_price
FROM {new_history} new JOIN {first_loads} old USING (feed, market_id, gas_day)
WHERE feed = 'prices' AND new_price IS DISTINCT FROM stored_price

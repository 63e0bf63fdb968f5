WITH exported AS (
    SELECT * FROM {export_lines} WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY feed, market_id, gas_day
                               ORDER BY created_dt DESC, export_id DESC, line_no DESC) = 1
), loaded AS (
    SELECT * FROM {local_history}
    QUALIFY row_number() OVER (
        PARTITION BY feed, market_id, gas_day ORDER BY created_dt DESC, instant, measures) = 1
)
SELECT feed, market_id, gas_day,
       if(feed = 'prices', exported.ref_price_tl_tcm, exported.trade_volume) AS export_amount,
       if(feed = 'prices', loaded.ref_price_tl_tcm, loaded.trade_volume) AS raw_amount,
       CASE WHEN loaded.id IS NULL THEN 'no_raw' WHEN export_amount = raw_amount THEN 'equal'
            ELSE 'different' END AS status
FROM exported LEFT JOIN loaded USING (feed, market_id, gas_day)

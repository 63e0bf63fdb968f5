-- The newest version of each market day in the stored mart; price is the lira price.
SELECT *, ref_price_tl_tcm AS price, date_trunc('month', gas_day)::DATE AS month,
       count(*) OVER (PARTITION BY market_id, gas_day) AS rows_merged
FROM mart_rows
QUALIFY row_number() OVER (
    PARTITION BY market_id, gas_day
    ORDER BY ts DESC, ref_price_eur_tcm, ref_price_tl_tcm, ref_price_usd_tcm, trade_volume) = 1

WITH rates AS (
    SELECT market_id, gas_day,
           unnest(['lira_per_usd', 'usd_per_eur', 'mmbtu_per_tcm']) AS ratio_name,
           unnest([ref_price_tl_tcm, ref_price_usd_tcm, ref_price_usd_tcm])::DOUBLE AS above,
           unnest([ref_price_usd_tcm, ref_price_eur_tcm, ref_price_usd_mmbtu])::DOUBLE AS below
    FROM {first_loads}
)
SELECT market_id, gas_day, ratio_name, above / below AS ratio,
       median(ratio) OVER peers AS median_ratio, count(*) OVER peers AS market_count
FROM rates WHERE above > 0 AND below > 0
WINDOW peers AS (PARTITION BY gas_day, ratio_name)
QUALIFY market_count >= 3 AND abs(ratio - median_ratio) > 0.02 * median_ratio

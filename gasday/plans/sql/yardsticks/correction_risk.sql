-- The rows to score, with what became of them.
SELECT market_id, gas_day,
       first(ref_price_tl_tcm ORDER BY created_dt, instant, measures) IS DISTINCT FROM
       first(ref_price_tl_tcm ORDER BY created_dt DESC, instant, measures) AS corrected
FROM {history} WHERE feed = 'prices' GROUP BY ALL
HAVING count(DISTINCT created_dt) > 1 AND min(created_dt) >= TIMESTAMPTZ '2025-01-15 00:00:00Z'

WITH touched AS (
    SELECT market_id, gas_day FROM {history}
    LEFT JOIN (SELECT market_id, max(ts) AS ts FROM mart_rows GROUP BY ALL) USING (market_id)
    WHERE ts IS NULL OR created_dt > ts
), changes AS (
    SELECT * FROM {fresh_mart} SEMI JOIN touched USING (market_id, gas_day)
)
SELECT *, 'replaced' AS action FROM changes SEMI JOIN mart_rows USING (market_id, gas_day)
UNION ALL
SELECT *, 'inserted' FROM changes ANTI JOIN mart_rows USING (market_id, gas_day)
UNION ALL
SELECT *, 'kept' FROM {stored_mart} ANTI JOIN changes USING (market_id, gas_day)

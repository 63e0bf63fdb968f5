-- A day of retention keeps the last two refreshes.
WITH refreshes AS (
    SELECT to_timestamp((epoch_us(latest) // 86400000000 + unnest([0, 1])) * 86400) AS ts
    FROM (SELECT max(created_dt) AS latest FROM {history})
), loaded AS (
    SELECT market_id, gas_day, max(created_dt) AS complete_at FROM {first_loads} GROUP BY ALL
)
SELECT ts, mart.*
FROM {fresh_mart} mart JOIN loaded USING (market_id, gas_day) JOIN refreshes ON complete_at < ts

WITH loaded_days AS (
    SELECT feed, market_id, gas_day, created_dt, count(*) AS row_count,
           first(measures ORDER BY instant, measures) AS chosen,
           lag(chosen) OVER (PARTITION BY feed, market_id, gas_day ORDER BY created_dt) AS previous
    FROM {history} GROUP BY feed, market_id, gas_day, created_dt
)
SELECT feed, market_id, created_dt, sum(row_count)::BIGINT AS row_count,
       count(*) FILTER (previous IS NULL) AS new_days,
       count(*) FILTER (previous IS NOT DISTINCT FROM chosen) AS repeated_days,
       count(*) - new_days - repeated_days AS changed_days,
       min(gas_day) AS first_day, max(gas_day) AS last_day
FROM loaded_days GROUP BY feed, market_id, created_dt

WITH days AS (
    SELECT DISTINCT feed, market_id, gas_day FROM {history}
), gaps AS (
    SELECT feed, market_id, gas_day + 1 AS gap_start,
           lead(gas_day) OVER (PARTITION BY feed, market_id ORDER BY gas_day) - 1 AS gap_end
    FROM days QUALIFY gap_end >= gap_start
)
SELECT *, (gap_end - gap_start + 1)::INT AS missing_days,
       (SELECT count(*) FROM days
        WHERE market_id = gaps.market_id AND gas_day BETWEEN gap_start AND gap_end)
           AS other_feed_days
FROM gaps

WITH candidates AS (
    SELECT feed, market_id, 'stored ' || id AS id, instant FROM {history}
    UNION ALL
    SELECT feed, market_id, concat_ws(' ', 'staged', response_id, item_index), instant
    FROM (SELECT *, unnest(range(deliveries)) FROM {items})
)
SELECT feed, market_id, count(*) AS row_count, count(*) FILTER (instant IS NULL) AS null_day_rows,
       count(DISTINCT id) FILTER (copies > 1) AS repeated_ids,
       null_day_rows = 0 AND repeated_ids = 0 AS passes
FROM (SELECT *, count(*) OVER (PARTITION BY feed, id) AS copies FROM candidates)
GROUP BY feed, market_id

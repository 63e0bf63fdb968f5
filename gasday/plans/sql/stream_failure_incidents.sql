WITH failures AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY market_id ORDER BY received_at)
                            + INTERVAL 30 MINUTE AS is_new
    FROM {verdicts} WHERE NOT accepted
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY market_id ORDER BY received_at)
               AS incident
    FROM failures
)
SELECT market_id, min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) AS failure_count, count(*) FILTER (feed = 'prices') AS price_failures
FROM numbered GROUP BY market_id, incident

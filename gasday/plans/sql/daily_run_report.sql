WITH answers AS (
    SELECT run_id, market_id, feed, max(received_at) AS answered_at
    FROM {verdicts} WHERE accepted GROUP BY ALL
)
SELECT run_id, market_id, if(count(answered_at) = 2, 'succeeded', 'failed') AS status,
       coalesce(string_agg(feed ORDER BY feed) FILTER (backfill), '') AS backfilled_feeds,
       coalesce(string_agg(feed ORDER BY feed) FILTER (answered_at IS NULL), '') AS failed_feeds,
       if(count(answered_at) = 2, max(answered_at), NULL) AS loaded_until
FROM {windows} LEFT JOIN answers USING (run_id, market_id, feed)
GROUP BY run_id, market_id

-- The stretches of each market's span that no accepted response of a feed covers.
WITH runs AS (
    SELECT * FROM load_runs WHERE interval_end > interval_start
), spans AS (
    SELECT market_id, unnest(['prices', 'volumes']) AS feed,
           min(interval_start) AS span_start, max(interval_end) AS span_end
    FROM runs GROUP BY market_id
), covers AS (
    SELECT market_id, feed, interval_end AS cover_end,
           interval_start - to_hours(if(force_backfill, 360 * 24, 0)) AS cover_start
    FROM runs JOIN {verdicts} USING (run_id, market_id) WHERE accepted
), candidates AS (
    SELECT market_id, feed, span_start AS gap_start FROM spans
    UNION
    SELECT market_id, feed, cover_end FROM covers
)
SELECT market_id, feed, gap_start,
       coalesce(min(cover_start) FILTER (cover_end > gap_start), span_end) AS gap_end
FROM candidates JOIN spans USING (market_id, feed) LEFT JOIN covers USING (market_id, feed)
GROUP BY market_id, feed, gap_start, span_end HAVING gap_end > gap_start

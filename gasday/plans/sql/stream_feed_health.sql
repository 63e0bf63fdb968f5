SELECT feed, to_timestamp((floor(epoch(received_at) / 900) - step) * 900) AS window_start,
       count(*) AS response_count, count(*) FILTER (NOT accepted) AS rejected_count,
       count(*) FILTER ((http_status BETWEEN 200 AND 299) IS NOT TRUE) AS http_error_count,
       sum(if(accepted, item_count, 0))::BIGINT AS item_count
FROM (SELECT *, unnest(range(4)) AS step FROM {verdicts}) GROUP BY ALL

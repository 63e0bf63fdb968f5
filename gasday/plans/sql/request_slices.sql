WITH slices AS (
    SELECT *, unnest(range(epoch(window_start)::BIGINT, epoch(window_end)::BIGINT, 30 * 86400))
               AS start_second
    FROM {windows}
)
SELECT run_id, feed,
       row_number() OVER (PARTITION BY run_id, feed ORDER BY start_second)::INT AS slice_no,
       market_id,
       strftime(timezone('UTC', to_timestamp(start_second)), '%Y-%m-%dT%H:%M:%S+00:00')
           AS start_text,
       strftime(timezone('UTC', least(to_timestamp(start_second + 30 * 86400), window_end)),
                '%Y-%m-%dT%H:%M:%S+00:00') AS end_text,
       json_object('startDate', start_text, 'endDate', end_text)::VARCHAR AS request_body
FROM slices

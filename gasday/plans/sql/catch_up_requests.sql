WITH slices AS (
    SELECT *, unnest(range(epoch_us(gap_start) // 1000000, end_second, 30 * 86400)) AS start_second
    FROM (SELECT *, (epoch_us(gap_end) + 999999) // 1000000 AS end_second FROM {unfetched})
)
SELECT feed,
       row_number() OVER (PARTITION BY market_id, feed, gap_start ORDER BY start_second)::INT
           AS slice_no,
       market_id,
       strftime(timezone('UTC', to_timestamp(start_second)), '%Y-%m-%dT%H:%M:%S+00:00')
           AS start_text,
       strftime(timezone('UTC', to_timestamp(least(start_second + 30 * 86400, end_second))),
                '%Y-%m-%dT%H:%M:%S+00:00') AS end_text,
       json_object('startDate', start_text, 'endDate', end_text)::VARCHAR AS request_body
FROM slices

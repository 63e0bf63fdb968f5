-- Each response once. elements is null unless it is well-formed.
SELECT *, if(json_valid(body), body, NULL)::JSON AS document,
       if(day_key IS NOT NULL AND json_type(document, '$.items') = 'ARRAY',
          json_extract(document, '$.items[*]'), NULL) AS elements
FROM (SELECT *, count(*) AS deliveries FROM feed_responses GROUP BY ALL)
LEFT JOIN {feeds} USING (feed)

-- Each response once, with the counts of its items and whether it is accepted.
SELECT *, len(elements) AS item_count,
       elements IS NOT NULL AND coalesce(invalid, 0) = 0 AS accepted
FROM {envelopes}
LEFT JOIN (SELECT response_id, count(*) FILTER (status <> 'valid') AS invalid,
                  min(gas_day) AS first_gas_day, max(gas_day) AS last_gas_day
           FROM {items} GROUP BY ALL) USING (response_id)

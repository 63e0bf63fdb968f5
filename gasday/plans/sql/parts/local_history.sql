-- Both raw tables, with gas_day as the date in the market's zone, or in UTC if it has none.
SELECT history.* REPLACE (timezone(coalesce(zones.name, 'UTC'), instant)::DATE AS gas_day)
FROM {history} history
LEFT JOIN markets USING (market_id)
LEFT JOIN (SELECT name FROM pg_timezone_names()) zones ON zones.name = markets.time_zone

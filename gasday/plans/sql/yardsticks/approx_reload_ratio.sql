-- The exact numbers of rows and of distinct market days.
SELECT feed, load_month, count(*) AS total, count(DISTINCT (market_id, gas_day)) AS days
FROM (SELECT *, unnest([strftime(timezone('UTC', created_dt), '%Y-%m'), 'all']) AS load_month
      FROM {history})
GROUP BY ALL

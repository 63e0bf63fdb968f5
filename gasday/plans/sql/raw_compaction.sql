SELECT feed, min(id) AS id, market_id, instant AS gas_day, created_dt
FROM (SELECT * FROM {history}
      WINDOW repeats AS (PARTITION BY feed, market_id, instant, measures)
      QUALIFY created_dt IN (min(created_dt) OVER repeats, max(created_dt) OVER repeats))
GROUP BY feed, market_id, instant, measures, created_dt

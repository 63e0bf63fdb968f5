-- The exact row counts of the markets with 1.5% or more of a month's rows.
SELECT *, (sum(own) OVER (PARTITION BY feed, load_month))::BIGINT AS total
FROM (SELECT feed, date_trunc('month', timezone('UTC', created_dt))::DATE AS load_month, market_id,
             count(*) AS own
      FROM {history} GROUP BY ALL)
QUALIFY own >= 0.015::DOUBLE * total

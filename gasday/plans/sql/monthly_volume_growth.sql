WITH months AS (
    SELECT market_id, month, sum(trade_volume) AS trade_volume FROM {daily} GROUP BY ALL
)
SELECT now.*,
       100 * (now.trade_volume - m.trade_volume)::DOUBLE / nullif(m.trade_volume, 0) AS mom_pct,
       100 * (now.trade_volume - y.trade_volume)::DOUBLE / nullif(y.trade_volume, 0) AS yoy_pct,
       sum(now.trade_volume) OVER (PARTITION BY now.market_id, year(now.month) ORDER BY now.month)
           AS ytd_volume
FROM months now
LEFT JOIN months m ON m.market_id = now.market_id AND m.month = now.month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.market_id = now.market_id AND y.month = now.month - INTERVAL 1 YEAR

WITH ranked AS (
    SELECT *, 100 * trade_volume::DOUBLE / sum(trade_volume) OVER (PARTITION BY month) AS share_pct,
           row_number() OVER (PARTITION BY month ORDER BY trade_volume DESC, market_id)::INT
               AS volume_rank
    FROM (SELECT market_id, month, sum(trade_volume) AS trade_volume FROM {daily} GROUP BY ALL)
    WHERE trade_volume > 0
)
SELECT now.month, now.volume_rank, now.market_id, market_name, now.trade_volume, now.share_pct,
       before.volume_rank AS prev_rank
FROM ranked now
LEFT JOIN markets USING (market_id)
LEFT JOIN ranked before
  ON before.market_id = now.market_id AND before.month = now.month - INTERVAL 1 MONTH
WHERE now.volume_rank <= 10

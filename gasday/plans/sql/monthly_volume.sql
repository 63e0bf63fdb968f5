SELECT market_id, month, sum(trade_volume) AS trade_volume FROM {daily} GROUP BY ALL

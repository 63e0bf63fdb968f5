SELECT market_id, gas_day, trade_volume, created_dt
FROM (SELECT * FROM raw_volumes
      UNION ALL BY NAME
      SELECT * FROM {accepted_items} WHERE feed = 'volumes')

SELECT coalesce(p.run_id, v.run_id) AS run_id, coalesce(p.market_id, v.market_id) AS market_id,
       p.response_id AS price_response_id, v.response_id AS volume_response_id,
       if(p.accepted AND v.accepted, greatest(p.received_at, v.received_at), NULL) AS ready_at
FROM (SELECT * FROM {verdicts} WHERE accepted AND feed = 'prices') p
FULL JOIN (SELECT * FROM {verdicts} WHERE accepted AND feed = 'volumes') v
  ON p.run_id = v.run_id AND p.market_id = v.market_id
 AND abs(epoch_us(p.received_at) - epoch_us(v.received_at)) <= 30 * 60 * 1000000

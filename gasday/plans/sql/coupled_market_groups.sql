WITH RECURSIVE moves AS (
    SELECT * FROM {returns} JOIN markets USING (market_id)
), links AS MATERIALIZED (
    SELECT a.market_id, b.market_id AS partner
    FROM moves a JOIN moves b USING (hub_id, gas_day)
    WHERE a.market_id <> b.market_id GROUP BY ALL
    HAVING count(*) >= 20 AND corr(a.log_return, b.log_return) BETWEEN 0.8 AND 2
), reached AS (
    SELECT market_id, market_id AS member FROM markets
    UNION
    SELECT reached.market_id, partner FROM reached JOIN links ON links.market_id = member
)
SELECT market_id, (SELECT count(*) FROM links WHERE market_id = reached.market_id) AS link_count,
       min(member) AS group_id, count(*) AS group_size
FROM reached GROUP BY market_id

WITH loads AS (
    SELECT *, date_trunc('month', gas_day)::DATE AS month,
           date_trunc('month', timezone('UTC', created_dt))::DATE AS loaded_in
    FROM {history} WHERE feed = 'volumes'
), kept AS (
    SELECT * FROM loads
    JOIN (SELECT DISTINCT market_id, month, loaded_in AS known_in FROM loads)
        USING (market_id, month)
    WHERE loaded_in <= known_in
    QUALIFY row_number() OVER (
        PARTITION BY market_id, gas_day, known_in ORDER BY created_dt DESC, instant, measures) = 1
)
SELECT market_id, month, known_in, count(*) AS day_count,
       sum(trunc(trade_volume, 10)::DECIMAL(38, 10)) AS trade_volume
FROM kept GROUP BY ALL

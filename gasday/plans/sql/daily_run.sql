WITH successful_runs AS (
    SELECT market_id, max(received_at) AS loaded_until
    FROM {verdicts} JOIN load_runs USING (run_id, market_id)
    WHERE accepted GROUP BY run_id, market_id HAVING count(DISTINCT feed) = 2
), released AS (
    SELECT * FROM {new_history} new SEMI JOIN load_runs USING (run_id, market_id)
    WHERE created_dt <= (SELECT max(loaded_until) FROM successful_runs
                         WHERE market_id = new.market_id)
), chosen AS (
    SELECT * FROM (SELECT * FROM {history} UNION ALL BY NAME SELECT * FROM released)
    QUALIFY row_number() OVER (
        PARTITION BY feed, market_id, gas_day ORDER BY created_dt, instant, measures) = 1
)
SELECT * FROM {mart_of_chosen}

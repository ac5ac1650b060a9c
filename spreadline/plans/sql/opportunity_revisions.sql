WITH per_batch AS (
    SELECT *, (buy_exchange, sell_exchange, buy_price, sell_price, profit_pct, volume_limit) AS fields
    FROM opportunity_writes
    WHERE ts IS NOT NULL AND trading_pair IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trading_pair, ts, batch_id ORDER BY write_id DESC) = 1
), changes AS (
    SELECT *
    FROM per_batch
    QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY trading_pair, ts ORDER BY batch_id)
)
SELECT * EXCLUDE (write_id, batch_id, fields), (row_number() OVER versions)::INTEGER AS version_no,
       batch_id AS from_batch_id, lead(batch_id) OVER versions AS to_batch_id
FROM changes
WINDOW versions AS (PARTITION BY trading_pair, ts ORDER BY batch_id)

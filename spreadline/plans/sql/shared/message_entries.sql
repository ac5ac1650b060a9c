-- One row per price of each well-formed message.
SELECT *, coalesce(isfinite(price) AND price > 0, false) AS is_usable
FROM (
    SELECT message_id, arrived_at, ts, trading_pair,
           unnest(json_keys(document, '$.prices')) AS exchange,
           unnest(json_extract_string(document, '$.prices.*'))::DOUBLE AS price
    FROM {{shared/judged_messages}}
    WHERE fault IS NULL
)

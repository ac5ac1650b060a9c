-- One row per entry of each readable payload; `price` is null unless it is usable.
WITH listed AS (
    SELECT payload_id, collector_id, exchange, fetched_at, payload_shape,
           CASE payload_shape
               WHEN 'list' THEN [item ->> '$.symbol' FOR item IN json_extract(document, '$[*]')]
               WHEN 'nested' THEN [request_symbol]
               ELSE json_keys(document, '$.result') END AS symbols,
           CASE payload_shape
               WHEN 'list' THEN [item ->> '$.price' FOR item IN json_extract(document, '$[*]')]
               WHEN 'nested' THEN [document ->> '$.data.amount']
               ELSE [item ->> '$.c[0]' FOR item IN json_extract(document, '$.result.*')] END AS texts
    FROM {{shared/judged_payloads}}
    WHERE fault IS NULL
), entries AS (
    SELECT * EXCLUDE (symbols, texts), generate_subscripts(symbols, 1)::INTEGER AS entry_no,
           unnest(symbols) AS raw_symbol, unnest(texts) AS price_text
    FROM listed
)
SELECT *, {{shared/pair_name}} AS trading_pair,
       CASE WHEN regexp_full_match(price_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(price_text AS DOUBLE)) AND try_cast(price_text AS DOUBLE) > 0
            THEN try_cast(price_text AS DOUBLE) END AS price
FROM entries

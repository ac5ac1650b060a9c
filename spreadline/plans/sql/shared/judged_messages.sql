-- Every snapshot message with its fields and, unless it is well-formed, its fault.
WITH texts AS (
    SELECT message_id, arrived_at, try(decode(message)) AS message_text FROM price_messages
), documents AS (
    SELECT *, CASE WHEN json_valid(message_text) THEN message_text::JSON END AS document FROM texts
), fields AS (
    SELECT *,
           CASE WHEN regexp_full_match(document ->> '$.timestamp',
                                       '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                THEN try_cast(document ->> '$.timestamp' AS TIMESTAMP) END AS ts,
           CASE WHEN json_type(document, '$.trading_pair') = 'VARCHAR'
                THEN document ->> '$.trading_pair' END AS trading_pair,
           CASE WHEN json_type(document, '$.prices') = 'OBJECT'
                THEN json_extract(document, '$.prices.*') END AS price_values
    FROM documents
)
SELECT *,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN ts IS NULL THEN 'bad_time'
            WHEN trading_pair IS NULL THEN 'no_pair'
            WHEN price_values IS NULL OR len(list_filter(price_values, lambda v:
                     json_type(v) NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
                     AND v::VARCHAR NOT IN ('"NaN"', '"Infinity"', '"-Infinity"'))) > 0
                THEN 'bad_prices' END AS fault
FROM fields

-- Each payload once, with its exchange's shape and, unless it is readable, its fault.
WITH documents AS (
    SELECT p.*, v.payload_shape, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM (SELECT DISTINCT * FROM venue_payloads) p
    LEFT JOIN venues v USING (exchange)
)
SELECT *,
       CASE WHEN coalesce(payload_shape, '') NOT IN ('list', 'nested', 'map') THEN 'unknown_exchange'
            WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN document IS NULL THEN 'not_json'
            WHEN payload_shape = 'list' AND json_type(document) = 'ARRAY' THEN NULL
            WHEN payload_shape = 'nested' AND json_type(document, '$.data') = 'OBJECT' THEN NULL
            WHEN payload_shape = 'map' AND json_type(document, '$.result') = 'OBJECT' THEN NULL
            ELSE 'wrong_shape' END AS fault
FROM documents

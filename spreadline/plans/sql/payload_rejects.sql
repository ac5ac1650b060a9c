SELECT payload_id, 0 AS entry_no, exchange, fault AS reason
FROM {{shared/judged_payloads}}
WHERE fault IS NOT NULL
UNION ALL
SELECT payload_id, entry_no, exchange,
       CASE WHEN raw_symbol IS NULL THEN 'no_symbol'
            WHEN price_text IS NULL THEN 'no_price'
            ELSE 'bad_price' END
FROM {{shared/payload_entries}}
WHERE raw_symbol IS NULL OR price IS NULL

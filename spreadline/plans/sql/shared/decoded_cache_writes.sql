-- Every cache write with the fields of its payload; null where absent or of the wrong type.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document FROM cache_writes
), typed AS (
    SELECT *,
           [CASE WHEN json_type(document, path) = 'VARCHAR' THEN document ->> path END
            FOR path IN ['$.timestamp', '$.trading_pair', '$.buy_exchange', '$.sell_exchange']
           ] AS texts,
           [CASE WHEN json_type(document, path) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 THEN (document ->> path)::DOUBLE END
            FOR path IN ['$.buy_price', '$.sell_price', '$.profit_pct', '$.volume_limit']
           ] AS numbers
    FROM documents
)
SELECT cache_write_id, cache_key, cached_at,
       CASE WHEN regexp_full_match(texts[1], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            THEN try_cast(texts[1] AS TIMESTAMP) END AS ts,
       texts[2] AS trading_pair, texts[3] AS buy_exchange, texts[4] AS sell_exchange,
       numbers[1] AS buy_price, numbers[2] AS sell_price, numbers[3] AS profit_pct,
       numbers[4] AS volume_limit,
       coalesce(ts IS NOT NULL AND trading_pair IS NOT NULL AND isfinite(profit_pct), false)
           AS is_well_formed
FROM typed

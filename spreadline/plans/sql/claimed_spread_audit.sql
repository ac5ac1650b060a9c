WITH actual AS (
    SELECT message_id, max(price) - min(price) AS actual_diff,
           (max(price) - min(price)) / min(price) * 100 AS actual_pct
    FROM {{shared/usable_prices}}
    GROUP BY message_id
    HAVING count(*) >= 2
), claimed AS (
    SELECT message_id, trading_pair,
           [CASE WHEN json_type(document, path) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                      AND isfinite(try_cast(document ->> path AS DOUBLE))
                 THEN (document ->> path)::DOUBLE END
            FOR path IN ['$.max_diff', '$.max_diff_pct']] AS claims
    FROM {{shared/judged_messages}}
)
SELECT message_id, trading_pair, claims[1] AS claimed_diff, actual_diff,
       claims[2] AS claimed_pct, actual_pct,
       CASE WHEN claimed_diff IS NULL OR claimed_pct IS NULL THEN 'missing'
            WHEN abs(claimed_diff - actual_diff) > 0.01 * actual_diff
              OR abs(claimed_pct - actual_pct) > 0.01 * actual_pct THEN 'wrong' END AS finding
FROM claimed
JOIN actual USING (message_id)
WHERE finding IS NOT NULL

WITH consensus AS (
    SELECT trading_pair, minute_start, median(price) AS consensus_price, count(*) AS exchange_count
    FROM {{shared/minute_closes}}
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT q.*, consensus_price, exchange_count,
       (price - consensus_price) / consensus_price * 100 AS deviation_pct
FROM {{shared/usable_quotes}} q
JOIN consensus c ON c.trading_pair = q.trading_pair AND minute_start = date_trunc('minute', observed_at)
WHERE abs(deviation_pct) > 2

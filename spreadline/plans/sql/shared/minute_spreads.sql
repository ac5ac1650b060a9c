-- The median price and the spread of every pair and minute with two or more exchanges.
SELECT minute_start, trading_pair, median(price) AS level,
       (max(price) - min(price)) / min(price) * 100 AS spread_pct
FROM {{shared/minute_closes}}
GROUP BY ALL
HAVING count(*) >= 2

SELECT minute_start, trading_pair,
       list(exchange ORDER BY exchange) AS exchanges, list(price ORDER BY exchange) AS prices,
       max(price) - min(price) AS max_diff,
       (max(price) - min(price)) / min(price) * 100 AS max_diff_pct
FROM {{shared/minute_closes}}
GROUP BY ALL
HAVING count(*) >= 2

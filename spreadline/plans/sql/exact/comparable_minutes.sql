-- The closing prices of each pair and minute in which two or more exchanges agree within 5%.
SELECT list(exchange ORDER BY exchange) AS exchanges, list(price ORDER BY exchange) AS prices
FROM {{shared/minute_closes}}
GROUP BY minute_start, trading_pair
HAVING count(*) >= 2 AND max(price) <= 1.05 * min(price)

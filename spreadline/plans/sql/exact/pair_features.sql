-- The three features by which pairs are clustered.
WITH routes AS (
    SELECT trading_pair, count(*) AS row_count, sum(ln(profit_pct)) AS log_total
    FROM {{shared/routed_history}}
    WHERE profit_pct > 0
    GROUP BY trading_pair, buy_exchange, sell_exchange
)
SELECT trading_pair, ln(sum(row_count)) AS log_count, sum(log_total) / sum(row_count) AS log_profit,
       max(row_count) / sum(row_count) AS top_route_share
FROM routes
GROUP BY trading_pair

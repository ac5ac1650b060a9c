SELECT trading_pair,
       (row_number() OVER (PARTITION BY trading_pair
                           ORDER BY count(*) DESC, buy_exchange, sell_exchange))::INTEGER AS route_rank,
       buy_exchange, sell_exchange, count(*) AS opportunity_count,
       count(*) / sum(count(*)) OVER (PARTITION BY trading_pair) AS pair_share,
       avg(profit_pct) AS avg_profit_pct, max(profit_pct) AS max_profit_pct
FROM {{shared/routed_history}}
GROUP BY trading_pair, buy_exchange, sell_exchange
QUALIFY route_rank <= 3

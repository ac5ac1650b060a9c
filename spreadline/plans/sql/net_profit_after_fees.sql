SELECT ts, trading_pair, buy_exchange, sell_exchange,
       buy_price * (1 + bought.fee_pct / 100) AS unit_cost,
       sell_price * (1 - sold.fee_pct / 100) AS unit_proceeds,
       (unit_proceeds - unit_cost) / unit_cost * 100 AS net_profit_pct
FROM stored_opportunities
JOIN venues bought ON bought.exchange = buy_exchange AND bought.fee_pct BETWEEN 0 AND 100
JOIN venues sold ON sold.exchange = sell_exchange AND sold.fee_pct BETWEEN 0 AND 100
WHERE isfinite(buy_price) AND buy_price > 0 AND isfinite(sell_price) AND sell_price > 0
  AND net_profit_pct > 0.01

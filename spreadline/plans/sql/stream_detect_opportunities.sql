WITH prices AS {{shared/timely_prices}}
SELECT * FROM {{shared/pools}} WHERE profit_pct > 0.01

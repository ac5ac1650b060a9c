WITH prices AS {{shared/usable_prices}}
SELECT * FROM {{shared/pools}} WHERE profit_pct > 0.01

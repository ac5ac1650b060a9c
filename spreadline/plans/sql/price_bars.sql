SELECT date_trunc('minute', observed_at) AS minute_start, trading_pair, exchange,
       first(price ORDER BY observed_at, seq) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY observed_at, seq) AS close_price,
       count(*) AS quote_count
FROM {{shared/usable_quotes}}
GROUP BY ALL

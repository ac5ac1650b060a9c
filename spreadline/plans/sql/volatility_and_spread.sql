WITH levels AS {{shared/minute_spreads}}
SELECT date_trunc('hour', this.minute_start) AS hour_start, this.trading_pair,
       count(*) AS minute_count, avg(this.spread_pct) AS avg_spread_pct,
       count(previous.level) AS return_count,
       100 * sqrt(sum(ln(this.level / previous.level) ^ 2)) AS volatility_pct
FROM levels this
LEFT JOIN levels previous ON previous.trading_pair = this.trading_pair
    AND previous.minute_start = this.minute_start - INTERVAL 1 MINUTE
GROUP BY ALL

-- Each exchange's latest quote of a pair in every clock minute.
SELECT date_trunc('minute', observed_at) AS minute_start, *
FROM {{shared/usable_quotes}}
QUALIFY row_number() OVER (
    PARTITION BY trading_pair, exchange, minute_start ORDER BY observed_at DESC, seq DESC) = 1

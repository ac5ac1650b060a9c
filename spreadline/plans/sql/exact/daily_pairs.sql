-- The pairs that each exchange quoted on each day.
SELECT exchange, observed_at::DATE AS quote_date, list(DISTINCT trading_pair) AS pairs,
       max(observed_at) AS last_observed_at
FROM {{shared/usable_quotes}}
GROUP BY ALL

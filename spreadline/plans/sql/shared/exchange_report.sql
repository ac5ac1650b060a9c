-- Counts and profits per exchange and side over `reported`, which the including statement defines
-- with a `report` column that tells its reports apart.
SELECT report, exchange,
       count(bought) AS buy_count, count(sold) AS sell_count,
       coalesce(sum(bought), 0) AS total_profit_buy, coalesce(sum(sold), 0) AS total_profit_sell,
       coalesce(avg(bought), 0) AS avg_profit_buy, coalesce(avg(sold), 0) AS avg_profit_sell
FROM (
    SELECT report, unnest([buy_exchange, sell_exchange]) AS exchange,
           unnest([profit_pct, NULL]) AS bought, unnest([NULL, profit_pct]) AS sold
    FROM reported
    WHERE buy_exchange IS NOT NULL AND sell_exchange IS NOT NULL AND isfinite(profit_pct)
)
GROUP BY report, exchange

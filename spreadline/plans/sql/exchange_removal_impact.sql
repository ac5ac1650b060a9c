WITH prices AS MATERIALIZED {{shared/usable_prices}}, spreads AS (
    SELECT removed,
           (max(price) - min(price)) / min(price) * 100 AS before,
           (max(price) FILTER (exchange <> removed) - min(price) FILTER (exchange <> removed))
               / min(price) FILTER (exchange <> removed) * 100 AS without
    FROM (SELECT DISTINCT ts, trading_pair, exchange AS removed FROM prices)
    JOIN prices USING (ts, trading_pair)
    GROUP BY ts, trading_pair, removed
)
SELECT removed AS exchange, count(*) AS opportunity_count, sum(before) AS total_profit_pct,
       count(*) FILTER (after = 0) AS lost_count,
       count(*) FILTER (after > 0 AND after < before) AS narrowed_count,
       sum(before - after) AS lost_profit_pct
FROM (SELECT *, CASE WHEN without > 0.01 THEN without ELSE 0 END AS after FROM spreads)
WHERE before > 0.01
GROUP BY ALL

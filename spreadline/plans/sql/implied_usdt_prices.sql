WITH RECURSIVE latest AS (
    SELECT trading_pair, base, quote, exchange, arg_max(price, (observed_at, seq)) AS price
    FROM {{shared/asset_quotes}}
    GROUP BY ALL
), links AS (
    SELECT trading_pair, rate, unnest([base, quote]) AS source, unnest([quote, base]) AS target,
           unnest([false, true]) AS to_base
    FROM (SELECT trading_pair, base, quote, median(price) AS rate FROM latest GROUP BY ALL)
), reached(asset, hops, via_pair, usdt_price) USING KEY (asset) AS (
    SELECT 'USDT', 0, NULL::VARCHAR, 1::DOUBLE
    UNION ALL
    SELECT target, min(hops) + 1, min(trading_pair),
           arg_min(if(to_base, usdt_price * rate, usdt_price / rate), trading_pair)
    FROM reached JOIN links ON source = asset
    WHERE target NOT IN (SELECT asset FROM recurring.reached)
    GROUP BY target
)
SELECT * FROM (SELECT DISTINCT source AS asset FROM links) LEFT JOIN reached USING (asset)

WITH closes AS {{shared/minute_closes}}, crosses AS (
    SELECT *, split_part(trading_pair, '/', 1) AS asset, split_part(trading_pair, '/', 2) AS via_asset
    FROM closes
    WHERE regexp_full_match(trading_pair, '[^/]+/[^/]+')
      AND asset <> via_asset AND 'USDT' NOT IN (asset, via_asset)
)
SELECT minute_start, exchange, asset, via_asset, direct.price AS direct_price,
       crosses.price * via.price AS implied_price,
       abs(direct_price - implied_price) / least(direct_price, implied_price) * 100 AS profit_pct,
       CASE WHEN direct_price < implied_price THEN 'direct' ELSE 'implied' END AS cheaper_side
FROM crosses
JOIN closes direct USING (minute_start, exchange)
JOIN closes via USING (minute_start, exchange)
WHERE direct.trading_pair = asset || '/USDT' AND via.trading_pair = via_asset || '/USDT'
  AND profit_pct > 0.01

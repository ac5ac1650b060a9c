SELECT ts, trading_pair, w.* EXCLUDE (ts, trading_pair, write_id, batch_id),
       CASE WHEN s.ts IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind,
       [name FOR name IN [
           CASE WHEN w.buy_exchange IS DISTINCT FROM s.buy_exchange THEN 'buy_exchange' END,
           CASE WHEN w.buy_price IS DISTINCT FROM s.buy_price THEN 'buy_price' END,
           CASE WHEN w.profit_pct IS DISTINCT FROM s.profit_pct THEN 'profit_pct' END,
           CASE WHEN w.sell_exchange IS DISTINCT FROM s.sell_exchange THEN 'sell_exchange' END,
           CASE WHEN w.sell_price IS DISTINCT FROM s.sell_price THEN 'sell_price' END,
           CASE WHEN w.volume_limit IS DISTINCT FROM s.volume_limit THEN 'volume_limit' END
       ] IF name IS NOT NULL AND s.ts IS NOT NULL] AS changed_fields
FROM {{shared/winning_writes}} w
LEFT JOIN stored_opportunities s USING (ts, trading_pair)
WHERE change_kind = 'inserted' OR len(changed_fields) > 0

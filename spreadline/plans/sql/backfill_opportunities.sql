SELECT found.*, CASE WHEN s.ts IS NULL THEN 'inserted' ELSE 'replaced' END AS merge_action
FROM {{detect_pooled_messages}} found
LEFT JOIN stored_opportunities s ON s.trading_pair = found.trading_pair AND s.ts = found.ts

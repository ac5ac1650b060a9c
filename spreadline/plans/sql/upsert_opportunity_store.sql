WITH winners AS {{shared/winning_writes}}
SELECT * EXCLUDE (write_id, batch_id), batch_id AS last_batch_id FROM winners
UNION ALL
SELECT *, NULL FROM stored_opportunities ANTI JOIN winners USING (trading_pair, ts)

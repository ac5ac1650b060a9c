-- The write of each pair and time with the greatest batch and write number.
SELECT *
FROM opportunity_writes
WHERE ts IS NOT NULL AND trading_pair IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trading_pair, ts ORDER BY batch_id DESC, write_id DESC) = 1

-- The usable prices of messages that arrived at most a minute after their time.
SELECT * FROM {{shared/usable_prices}} WHERE arrived_at <= ts + INTERVAL 60 SECOND

SELECT DISTINCT message_text, ts, trading_pair
FROM {{shared/judged_messages}}
WHERE fault IS NULL AND arrived_at <= ts + INTERVAL 60 SECOND

SELECT *
FROM {{stream_detect_opportunities}}
WHERE ts + INTERVAL 60 SECOND < (SELECT max(arrived_at) FROM price_messages)

-- How many messages there are, how many are malformed, and how many others came too late.
SELECT count(*) AS messages_read, count(fault) AS malformed_messages,
       count(*) FILTER (fault IS NULL AND arrived_at > ts + INTERVAL 60 SECOND) AS late_messages
FROM {{shared/judged_messages}}

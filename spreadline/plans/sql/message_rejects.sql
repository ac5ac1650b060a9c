WITH unusable AS (SELECT message_id FROM {{shared/message_entries}} WHERE NOT is_usable)
SELECT message_id, arrived_at,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN message_id IN (FROM unusable) THEN 'unusable_price'
            WHEN len(price_values) = 0 THEN 'no_prices' END AS reason
FROM {{shared/judged_messages}}
WHERE fault IS NOT NULL OR message_id IN (FROM unusable) OR len(price_values) = 0

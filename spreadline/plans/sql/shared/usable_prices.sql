-- The finite prices above zero in well-formed messages.
SELECT * FROM {{shared/message_entries}} WHERE is_usable

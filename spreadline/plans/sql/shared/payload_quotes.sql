-- Each payload's last good entry per pair.
SELECT *
FROM {{shared/good_entries}}
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY payload_id, trading_pair)

-- The usable quotes of pairs that link two different assets.
SELECT *, split_part(trading_pair, '/', 1) AS base, split_part(trading_pair, '/', 2) AS quote
FROM {{shared/usable_quotes}}
WHERE regexp_full_match(trading_pair, '[^/]+/[^/]+') AND base <> quote

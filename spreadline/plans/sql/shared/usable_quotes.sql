-- Each quote once, if all its fields are filled and its price is finite and above zero.
SELECT DISTINCT *
FROM venue_quotes
WHERE observed_at IS NOT NULL AND exchange IS NOT NULL AND trading_pair IS NOT NULL
  AND isfinite(price) AND price > 0

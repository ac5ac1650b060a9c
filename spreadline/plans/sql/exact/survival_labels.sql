-- Whether each held-out opportunity's route shows up again 5 to 10 seconds later.
WITH routed AS {{shared/routed_history}}
SELECT ts, trading_pair, EXISTS (
           SELECT 1 FROM routed later
           WHERE later.trading_pair = here.trading_pair
             AND later.buy_exchange = here.buy_exchange AND later.sell_exchange = here.sell_exchange
             AND later.ts BETWEEN here.ts + INTERVAL 5 SECOND AND here.ts + INTERVAL 10 SECOND
       ) AS survived
FROM routed here
WHERE ts >= '2025-03-12'

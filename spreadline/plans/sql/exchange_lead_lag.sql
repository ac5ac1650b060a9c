WITH closes AS (
    SELECT trading_pair, exchange, time_bucket(INTERVAL 10 SECOND, observed_at) AS bucket,
           arg_max(price, (observed_at, seq)) AS price
    FROM {{shared/usable_quotes}}
    GROUP BY ALL
), moves AS (
    SELECT this.trading_pair, this.exchange, this.bucket, ln(this.price / previous.price) AS change
    FROM closes this
    JOIN closes previous ON previous.trading_pair = this.trading_pair
        AND previous.exchange = this.exchange AND previous.bucket = this.bucket - INTERVAL 10 SECOND
    WHERE abs(change) <= 0.05
)
SELECT x.exchange AS leader, y.exchange AS follower, lag_seconds, count(*) AS sample_count,
       CASE WHEN count(*) >= 10 AND min(x.change) < max(x.change) AND min(y.change) < max(y.change)
            THEN corr(x.change, y.change) END AS correlation
FROM (SELECT *, unnest([0, 10, 20]) AS lag_seconds FROM moves) x
JOIN moves y ON y.trading_pair = x.trading_pair AND y.bucket = x.bucket + to_seconds(lag_seconds)
WHERE x.exchange <> y.exchange
GROUP BY x.exchange, y.exchange, lag_seconds

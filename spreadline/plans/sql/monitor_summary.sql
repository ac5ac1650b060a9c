SELECT count(*) AS total_opportunities, avg(printf('%.2f', profit_pct)::DOUBLE) AS avg_profit
FROM {{monitor_latest_per_pair}}

SELECT ts::DATE AS trade_date,
       (row_number() OVER (PARTITION BY trading_pair, trade_date
                           ORDER BY profit_pct DESC, ts DESC))::INTEGER AS profit_rank, *
FROM stored_opportunities
WHERE isfinite(profit_pct)
QUALIFY profit_rank <= 5

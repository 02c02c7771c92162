-- The current bars that have a return on the preceding close.
SELECT symbol, date,
       100 * (close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1)
           AS daily_return_pct
FROM $current_bars
QUALIFY daily_return_pct IS NOT NULL

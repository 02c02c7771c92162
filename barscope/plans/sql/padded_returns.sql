WITH filled AS (
    SELECT symbol, date,
           last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date) AS filled_close,
           close IS NULL AS was_filled
    FROM $current_bars
)
SELECT *, 100 * (filled_close / nullif(lag(filled_close) OVER series, 0) - 1) AS daily_return_pct
FROM filled
WINDOW series AS (PARTITION BY symbol ORDER BY date)
QUALIFY daily_return_pct IS NOT NULL

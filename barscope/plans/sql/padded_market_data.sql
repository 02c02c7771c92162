WITH series AS (
    SELECT *, date AS place,
           last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date) AS return_close
    FROM $monitored_bars
)
SELECT * FROM $indicators_by_return_close WHERE daily_return_pct IS NOT NULL

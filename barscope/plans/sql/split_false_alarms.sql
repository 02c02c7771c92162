WITH adjusted_returns AS (
    SELECT symbol, date,
           100 * (close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1) AS x
    FROM $split_adjusted_bars
), adjusted AS (
    SELECT *, stddev_samp(x) OVER own AS deviation,
           coalesce(deviation >= 1e-9 AND abs(x - avg(x) OVER own) > 2.5 * (1 + 1e-9) * deviation,
                    false) AS flag_adjusted
    FROM adjusted_returns
    WINDOW own AS (PARTITION BY symbol)
)
SELECT symbol, date, CASE WHEN flag_zscore THEN 'false_alarm' ELSE 'hidden' END AS verdict,
       daily_return_pct AS raw_return, x AS adjusted_return
FROM $zscore_flags JOIN adjusted USING (symbol, date)
WHERE flag_zscore <> flag_adjusted

WITH running AS (
    SELECT symbol, date, daily_return_pct, flag_zscore, count(*) OVER so_far AS history,
           avg(daily_return_pct) OVER so_far AS mean,
           stddev_samp(daily_return_pct) OVER so_far AS deviation
    FROM $zscore_flags
    WINDOW so_far AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date, history,
       CASE WHEN deviation >= 1e-9 THEN (daily_return_pct - mean) / deviation END AS zscore,
       coalesce(abs(zscore) > 2.5 * (1 + 1e-9), false) AS flag_then,
       flag_zscore AS flag_now
FROM running

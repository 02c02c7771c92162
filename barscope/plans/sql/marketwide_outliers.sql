WITH pooled AS (
    SELECT *, daily_return_pct AS x, avg(x) OVER () AS mean, stddev_samp(x) OVER () AS deviation,
           quantile_cont(x, 0.25) OVER () AS q1, quantile_cont(x, 0.75) OVER () AS q3
    FROM $defined_returns
)
SELECT symbol, date, daily_return_pct,
       CASE WHEN deviation >= 1e-9 THEN (x - mean) / deviation END AS zscore,
       coalesce(abs(zscore) > 2.5 * (1 + 1e-9), false) AS flag_zscore,
       greatest(x - (q3 + 2 * (q3 - q1)), q1 - 2 * (q3 - q1) - x) > 1e-9 * abs(x) AS flag_iqr
FROM pooled
WHERE flag_zscore OR flag_iqr

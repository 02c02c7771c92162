SELECT *,
       CASE WHEN stddev_samp(daily_return_pct) OVER own >= 1e-9
            THEN (daily_return_pct - avg(daily_return_pct) OVER own)
                 / stddev_samp(daily_return_pct) OVER own END AS zscore,
       coalesce(abs(zscore) > 2.5 * (1 + 1e-9), false) AS flag_zscore
FROM $defined_returns
WINDOW own AS (PARTITION BY symbol)

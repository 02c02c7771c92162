WITH quartiles AS (
    SELECT *, quantile_cont(daily_return_pct, [0.25, 0.75]) OVER (PARTITION BY symbol) AS q
    FROM $defined_returns
)
SELECT symbol, date, daily_return_pct,
       q[1] - 2 * (q[2] - q[1]) AS lower_fence,
       q[2] + 2 * (q[2] - q[1]) AS upper_fence,
       greatest(daily_return_pct - upper_fence, lower_fence - daily_return_pct)
           > 1e-9 * abs(daily_return_pct) AS flag_iqr
FROM quartiles

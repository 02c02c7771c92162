WITH RECURSIVE passes AS (
    SELECT *, 0 AS round_no, NULL::DOUBLE AS zscore, false AS removed, true AS goes_on
    FROM $defined_returns
    UNION ALL
    SELECT symbol, date, daily_return_pct, round_no + 1, z, is_out,
           bool_or(is_out) OVER (PARTITION BY symbol)
    FROM (
        SELECT *,
               CASE WHEN stddev_samp(daily_return_pct) OVER own >= 1e-9
                    THEN (daily_return_pct - avg(daily_return_pct) OVER own)
                         / stddev_samp(daily_return_pct) OVER own END AS z,
               coalesce(abs(z) > 2.5 * (1 + 1e-9), false) AS is_out
        FROM passes
        WHERE goes_on AND NOT removed
        WINDOW own AS (PARTITION BY symbol)
    )
)
SELECT symbol, date, daily_return_pct, round_no, zscore FROM passes WHERE removed

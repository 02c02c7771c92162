WITH earlier AS (SELECT * FROM daily_bars WHERE received_at < TIMESTAMPTZ '2025-02-01 06:00:00+00'),
old_rows AS (WITH daily_bars AS (SELECT * FROM earlier) SELECT * FROM $market_data),
new_rows AS (SELECT * FROM $market_data),
old_values AS (UNPIVOT old_rows ON COLUMNS(* EXCLUDE (symbol, date, company, trend_signal))),
new_values AS (UNPIVOT new_rows ON COLUMNS(* EXCLUDE (symbol, date, company, trend_signal))),
changed AS (
    SELECT DISTINCT symbol, date
    FROM old_values AS o FULL JOIN new_values AS n USING (symbol, date, name)
    WHERE o.trend_signal IS DISTINCT FROM n.trend_signal
       OR abs(o.value - n.value) > 1e-9 * abs(n.value)
)
SELECT symbol, date,
       CASE WHEN o.company IS NULL THEN 'inserted' WHEN n.company IS NULL THEN 'deleted'
            ELSE 'updated' END AS action,
       n.close, n.daily_return_pct, n.ma_50, n.volume_ratio
FROM changed
LEFT JOIN old_rows AS o USING (symbol, date)
LEFT JOIN new_rows AS n USING (symbol, date)

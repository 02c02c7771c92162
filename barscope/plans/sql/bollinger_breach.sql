SELECT symbol, date, close, bb_upper, bb_lower,
       coalesce(greatest(close - bb_upper, bb_lower - close) > 1e-9 * abs(close), false) AS flag_bb
FROM $daily_indicators
WHERE daily_return_pct IS NOT NULL

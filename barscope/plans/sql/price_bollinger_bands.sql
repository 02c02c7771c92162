SELECT symbol, date, close,
       CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma_20,
       ma_20 + 2 * stddev_samp(close) OVER w20 AS bb_upper,
       ma_20 - 2 * stddev_samp(close) OVER w20 AS bb_lower,
       coalesce(greatest(close - bb_upper, bb_lower - close) > 1e-9 * abs(close), false) AS flag_bb
FROM $current_bars
WINDOW w20 AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)

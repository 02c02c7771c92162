-- The 15 indicators of "series", ordered by "place", with returns taken from "return_close".
WITH lagged AS (
    SELECT *,
           lag(close) OVER (PARTITION BY symbol ORDER BY place) AS prev,
           100 * (return_close / nullif(lag(return_close) OVER (PARTITION BY symbol ORDER BY place), 0)
                  - 1) AS daily_return_pct,
           CASE WHEN close / nullif(prev, 0) > 0 THEN ln(close / prev) END AS log_return,
           CASE WHEN close > prev THEN close - prev WHEN close <= prev THEN 0 END AS up,
           CASE WHEN close < prev THEN prev - close WHEN close >= prev THEN 0 END AS down
    FROM series
), rolled AS (
    SELECT *,
           CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS ma_5,
           CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma_20,
           CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS ma_50,
           CASE WHEN count(daily_return_pct) OVER w20 = 20
                THEN stddev_samp(daily_return_pct) OVER w20 END AS volatility_20d,
           CASE WHEN count(up) OVER w14 = 14 THEN avg(up) OVER w14 END AS gain,
           CASE WHEN count(down) OVER w14 = 14 THEN avg(down) OVER w14 END AS loss,
           CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END AS mean_volume
    FROM lagged
    WINDOW w5 AS (PARTITION BY symbol ORDER BY place ROWS 4 PRECEDING),
           w14 AS (PARTITION BY symbol ORDER BY place ROWS 13 PRECEDING),
           w20 AS (PARTITION BY symbol ORDER BY place ROWS 19 PRECEDING),
           w50 AS (PARTITION BY symbol ORDER BY place ROWS 49 PRECEDING)
)
SELECT * EXCLUDE (place, return_close, prev, up, down, gain, loss, mean_volume),
       ma_20 + 2 * volatility_20d AS bb_upper,
       ma_20 - 2 * volatility_20d AS bb_lower,
       (bb_upper - bb_lower) / nullif(ma_20, 0) AS bb_width,
       100 - 100 / (1 + gain / (loss + 1e-9)) AS rsi_14,
       mean_volume AS volume_ma20,
       volume / nullif(mean_volume, 0) AS volume_ratio,
       100 * (high - low) / nullif(close, 0) AS daily_range_pct,
       100 * (open - prev) / nullif(prev, 0) AS gap_pct,
       CASE WHEN ma_5 - ma_20 > 1e-9 * abs(ma_20) THEN 'Bullish' ELSE 'Bearish' END AS trend_signal
FROM rolled

WITH turns AS (
    SELECT *, trend_signal <> lag(trend_signal) OVER (PARTITION BY symbol ORDER BY date) AS turned
    FROM $daily_indicators
    WHERE ma_20 IS NOT NULL
), trends AS (
    SELECT *, count(*) FILTER (turned) OVER (PARTITION BY symbol ORDER BY date) AS trend FROM turns
)
SELECT symbol, date, trend_signal, close, ma_5, ma_20,
       count(*) OVER (PARTITION BY symbol, trend) AS bars_held
FROM trends
QUALIFY turned

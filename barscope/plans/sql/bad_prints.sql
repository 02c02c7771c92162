WITH levelled AS (
    SELECT *, median(close) FILTER (close > 0) OVER (
                  PARTITION BY symbol ORDER BY date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
              ) AS level
    FROM $current_bars
)
SELECT symbol, date, lag(close) OVER series AS previous_close, close,
       lead(close) OVER series AS next_close, close / sqrt(previous_close * next_close) AS factor
FROM levelled
WHERE close > 0
WINDOW series AS (PARTITION BY symbol ORDER BY date)
QUALIFY greatest(previous_close / next_close, next_close / previous_close) <= 1.5 * (1 + 1e-9)
    AND greatest(close / greatest(previous_close, next_close, level),
                 least(previous_close, next_close, level) / close) > 3 * (1 + 1e-9)

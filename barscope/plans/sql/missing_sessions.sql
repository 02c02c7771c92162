WITH covered AS (
    SELECT symbol, date AS resumed, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS paused
    FROM $current_bars JOIN trading_calendar USING (date)
    WHERE is_open AND close IS NOT NULL
)
SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*) AS sessions
FROM covered JOIN trading_calendar ON date > paused AND date < resumed
WHERE is_open
GROUP BY symbol, resumed

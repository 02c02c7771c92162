WITH delivered AS (
    SELECT symbol, count(DISTINCT date) AS dates, min(date) AS first_date, max(date) AS last_date
    FROM daily_bars
    WHERE symbol IS NOT NULL AND date <= DATE '2025-02-28'
    GROUP BY symbol
), lagging AS (
    SELECT *, (SELECT count(*) FROM trading_calendar
               WHERE is_open AND date > last_date AND date <= DATE '2025-02-28') AS sessions_behind
    FROM delivered
)
SELECT symbol,
       CASE WHEN watchlist.symbol IS NULL THEN 'unlisted' WHEN dates IS NULL THEN 'no_data'
            WHEN sessions_behind > 0 THEN 'stale' ELSE 'current' END AS state,
       coalesce(dates, 0) AS days, first_date, last_date, sessions_behind
FROM lagging FULL JOIN watchlist USING (symbol)

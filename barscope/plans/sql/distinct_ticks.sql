-- Each intraday bar that has a symbol and a time, once, with its place in the series.
SELECT tick_id, symbol, bar_time,
       CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       CASE WHEN isfinite(close) THEN close END AS close,
       volume,
       row_number() OVER (PARTITION BY symbol ORDER BY bar_time, tick_id) AS place
FROM (SELECT DISTINCT ON (tick_id) * FROM intraday_bars)
WHERE symbol IS NOT NULL AND bar_time IS NOT NULL

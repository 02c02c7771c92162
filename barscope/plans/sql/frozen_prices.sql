WITH islands AS (
    SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY date) AS next_close,
           row_number() OVER (PARTITION BY symbol ORDER BY date)
           - row_number() OVER (PARTITION BY symbol, close ORDER BY date) AS island
    FROM $current_bars
)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS bars, close,
       sum(volume)::BIGINT AS volume,
       100 * (last(next_close ORDER BY date) / nullif(close, 0) - 1) AS next_return_pct
FROM islands
WHERE close IS NOT NULL
GROUP BY symbol, close, island
HAVING count(*) >= 5

WITH weeks AS (
    SELECT symbol, date_trunc('week', date)::DATE AS week_start, count(*) AS bars,
           first(open ORDER BY date) FILTER (open IS NOT NULL) AS open,
           max(high) AS high, min(low) AS low,
           last(close ORDER BY date) FILTER (close IS NOT NULL) AS close,
           sum(volume)::BIGINT AS volume
    FROM $current_bars
    GROUP BY ALL
)
SELECT *, 100 * (close / nullif(lag(close) OVER series, 0) - 1) AS return_pct
FROM weeks
WINDOW series AS (PARTITION BY symbol ORDER BY week_start)

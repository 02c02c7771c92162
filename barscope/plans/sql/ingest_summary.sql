SELECT count(*) AS raw_rows,
       count(DISTINCT bar_id) AS deliveries,
       count(*) FILTER (NOT has_key) AS keyless_rows,
       count(DISTINCT (symbol, date)) FILTER (has_key) AS bars,
       count(DISTINCT symbol) FILTER (has_key) AS symbols,
       min(date) FILTER (has_key) AS first_date,
       max(date) FILTER (has_key) AS last_date
FROM (SELECT *, symbol IS NOT NULL AND date IS NOT NULL AS has_key FROM daily_bars)

WITH stacked AS (
    SELECT 'main' AS feed, bar_id AS source_id, * EXCLUDE (bar_id) FROM daily_bars
    UNION ALL BY NAME
    SELECT 'backup' AS feed, line_id AS source_id, * EXCLUDE (line_id, date),
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
                THEN TRY_CAST(date AS DATE) END AS date
    FROM backup_bars
)
SELECT feed, source_id, symbol, date,
       CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       CASE WHEN isfinite(close) THEN close END AS close,
       volume, company, received_at
FROM stacked

WITH bars AS (SELECT * FROM $current_feed_bars),
m AS (SELECT * FROM bars WHERE feed = 'main'),
b AS (SELECT * FROM bars WHERE feed = 'backup'),
spans AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM b GROUP BY symbol),
compared AS (
    SELECT symbol, date,
           CASE WHEN b.feed IS NULL THEN 'main_only'
                WHEN m.feed IS NULL THEN 'backup_only'
                WHEN abs(m.close - b.close) > 0.005 OR (m.close IS NULL) <> (b.close IS NULL)
                    THEN 'close_differs'
                WHEN m.volume IS DISTINCT FROM b.volume THEN 'volume_differs' END AS finding,
           m.close AS main_close, b.close AS backup_close,
           m.volume AS main_volume, b.volume AS backup_volume
    FROM m FULL JOIN b USING (symbol, date)
)
SELECT compared.*
FROM compared JOIN spans USING (symbol)
WHERE finding IS NOT NULL AND date BETWEEN first_date AND last_date

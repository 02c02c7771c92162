WITH first_load AS (
    SELECT DISTINCT symbol, date, true AS was_stored
    FROM daily_bars
    WHERE received_at < TIMESTAMPTZ '2025-02-01 06:00:00+00'
)
SELECT symbol, date, bar_id, open, high, low, close, volume, received_at,
       CASE WHEN was_stored IS NULL THEN 'inserted'
            WHEN received_at >= TIMESTAMPTZ '2025-02-01 06:00:00+00' THEN 'updated'
            ELSE 'kept' END AS action
FROM $current_bars LEFT JOIN first_load USING (symbol, date)

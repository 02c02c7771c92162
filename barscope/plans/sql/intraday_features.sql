WITH series AS (SELECT * FROM $distinct_ticks)
SELECT * EXCLUDE (open, high, low, volume) FROM $indicators WHERE daily_return_pct IS NOT NULL

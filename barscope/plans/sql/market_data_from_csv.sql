WITH series AS (SELECT *, date AS place FROM $ingested_bars)
SELECT * FROM $indicators WHERE daily_return_pct IS NOT NULL

WITH series AS (SELECT * FROM $distinct_ticks)
SELECT tick_id, symbol, bar_time, volume, volume_ratio
FROM $indicators
WHERE volume_ratio > 2.5 * (1 + 1e-9)

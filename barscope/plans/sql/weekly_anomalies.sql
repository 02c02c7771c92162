WITH monitored AS (
    SELECT * FROM daily_bars
    WHERE symbol IN (SELECT symbol FROM watchlist)
      AND date BETWEEN DATE '2023-01-01' AND DATE '2025-03-10'
), series AS (
    WITH daily_bars AS (SELECT * FROM monitored) SELECT *, week_start AS place FROM $weekly_bars
), features AS (SELECT * FROM $indicators WHERE daily_return_pct IS NOT NULL)
SELECT symbol, week_start, bars, close, return_pct, volume_ratio, flag_zscore, flag_iqr, flag_bb,
       flag_volume, anomaly_score, severity, anomaly_direction
FROM $votes
WHERE is_anomaly

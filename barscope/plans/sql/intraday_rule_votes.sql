WITH features AS (SELECT * FROM $intraday_features)
SELECT tick_id, symbol, bar_time, daily_return_pct, flag_zscore, flag_iqr, flag_bb, flag_volume,
       anomaly_score, severity
FROM $votes
WHERE is_anomaly

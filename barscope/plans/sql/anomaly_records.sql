SELECT symbol, company, date, close, daily_return_pct, volume_ratio, anomaly_score, severity,
       anomaly_direction, flag_zscore, flag_iqr, flag_bb, flag_volume,
       TIMESTAMPTZ '2025-03-10 06:00:00+00' AS detected_at
FROM $rule_votes
WHERE is_anomaly

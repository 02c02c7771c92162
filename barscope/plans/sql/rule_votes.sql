SELECT symbol, date, company, close, daily_return_pct, volume_ratio, flag_zscore, flag_iqr, flag_bb,
       flag_volume, anomaly_score, is_anomaly, severity, anomaly_direction
FROM $graded_market_data

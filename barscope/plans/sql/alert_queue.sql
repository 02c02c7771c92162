SELECT symbol, date, row_number() OVER (ORDER BY anomaly_score DESC, symbol, date) AS position,
       anomaly_score, severity,
       printf('[%s] %s moved %+.2f%% on %s. Anomaly score: %d/5 — %s', severity, symbol,
              daily_return_pct, date::VARCHAR, anomaly_score, anomaly_direction) AS message
FROM $standing_alerts

SELECT symbol, date, anomaly_score, severity, anomaly_direction, daily_return_pct
FROM $anomaly_listing
WHERE severity IN ('High', 'Critical')

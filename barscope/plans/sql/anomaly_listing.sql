SELECT symbol, company, date, close, daily_return_pct, anomaly_score, severity, anomaly_direction
FROM $rule_votes
WHERE is_anomaly

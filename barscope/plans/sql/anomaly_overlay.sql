SELECT symbol, date, close, daily_return_pct,
       CASE WHEN is_anomaly THEN anomaly_score END AS anomaly_score,
       CASE WHEN is_anomaly THEN severity END AS severity,
       is_anomaly
FROM $rule_votes

SELECT 'ANOMALY_DETECTED' AS alert_type, '2025-03-10T06:00:00' AS timestamp, symbol,
       date::VARCHAR AS date, a.severity, round(daily_return_pct, 2) AS return_pct,
       a.anomaly_score || '/5' AS score, anomaly_direction AS direction, message
FROM $standing_alerts AS a JOIN $alert_queue USING (symbol, date)

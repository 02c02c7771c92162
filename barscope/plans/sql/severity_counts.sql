SELECT symbol, severity, count(*) AS anomalies FROM $anomaly_listing GROUP BY ALL

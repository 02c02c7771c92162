SELECT count(*) AS rows_processed,
       count(*) FILTER (is_anomaly) AS anomalies_found,
       count(*) FILTER (severity IN ('High', 'Critical')) AS alerts
FROM $rule_votes

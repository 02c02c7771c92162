SELECT symbol, date, severity, (dense_rank() OVER (ORDER BY symbol) - 1)::INT AS lane,
       CASE WHEN severity <> 'Moderate' THEN printf('%+.1f%%', daily_return_pct) END AS label
FROM $anomaly_listing

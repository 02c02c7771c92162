SELECT symbol, date, (dense_rank() OVER (ORDER BY symbol) - 1)::INT AS panel, close, ma_20,
       CASE WHEN is_anomaly THEN close END AS anomaly_close
FROM $graded_market_data
QUALIFY panel < 5

SELECT date, count(*) AS symbols,
       count(*) FILTER (daily_return_pct > 0) AS advancers,
       count(*) FILTER (daily_return_pct < 0) AS decliners,
       count(*) FILTER (trend_signal = 'Bullish') AS bullish,
       median(daily_return_pct) AS median_return,
       count(*) FILTER (anomaly_score >= 2) AS anomalies,
       count(*) FILTER (anomaly_score >= 3) AS alerts,
       anomalies / symbols AS anomaly_share
FROM $graded_market_data
GROUP BY date

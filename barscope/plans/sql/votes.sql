-- The four rule flags and the grades of the rows that the enclosing statement calls "features".
WITH figures AS (
    SELECT symbol,
           avg(daily_return_pct) AS mean,
           stddev_samp(daily_return_pct) AS deviation,
           quantile_cont(daily_return_pct, 0.25) AS q1,
           quantile_cont(daily_return_pct, 0.75) AS q3
    FROM features
    GROUP BY symbol
)
SELECT *,
       daily_return_pct AS x,
       CASE WHEN deviation >= 1e-9 THEN (x - mean) / deviation END AS zscore,
       coalesce(abs(zscore) > 2.5 * (1 + 1e-9), false) AS flag_zscore,
       greatest(x - (q3 + 2 * (q3 - q1)), q1 - 2 * (q3 - q1) - x) > 1e-9 * abs(x) AS flag_iqr,
       coalesce(greatest(close - bb_upper, bb_lower - close) > 1e-9 * abs(close), false) AS flag_bb,
       coalesce(volume_ratio > 2.5 * (1 + 1e-9), false) AS flag_volume,
       flag_zscore::INT + flag_iqr::INT + flag_bb::INT + flag_volume::INT AS anomaly_score,
       anomaly_score >= 2 AS is_anomaly,
       CASE anomaly_score WHEN 0 THEN 'Normal' WHEN 1 THEN 'Watch' WHEN 2 THEN 'Moderate'
                          WHEN 3 THEN 'High' ELSE 'Critical' END AS severity,
       CASE WHEN x > 0 THEN 'Positive Spike' WHEN x < 0 THEN 'Negative Drop' ELSE 'Neutral' END
           AS anomaly_direction
FROM features JOIN figures USING (symbol)

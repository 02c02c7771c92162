SELECT symbol, date, replace(symbol, '.NS', '') AS label,
       CASE WHEN daily_return_pct < 0 THEN '-' ELSE '+' END
           || round(abs(daily_return_pct)::VARCHAR::DECIMAL(38, 20), 2) || '%' AS return_label,
       anomaly_score || '/5' AS score_label
FROM $rule_votes

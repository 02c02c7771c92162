WITH in_range AS (SELECT * FROM daily_bars WHERE date >= DATE '2023-01-01'),
textbook AS (WITH daily_bars AS (SELECT * FROM in_range) SELECT * FROM $price_bollinger_bands)
SELECT severity AS default_severity,
       ['Normal', 'Watch', 'Moderate', 'High', 'Critical'][
           1 + anomaly_score - v.flag_bb::INT + textbook.flag_bb::INT] AS textbook_severity,
       count(*) AS bars
FROM $rule_votes AS v JOIN textbook USING (symbol, date)
GROUP BY ALL

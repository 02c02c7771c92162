SELECT * FROM $daily_indicators WHERE daily_return_pct IS NOT NULL

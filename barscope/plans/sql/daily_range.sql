SELECT symbol, date, high, low, daily_range_pct FROM $daily_indicators

SELECT symbol, date, close, daily_return_pct FROM $daily_indicators

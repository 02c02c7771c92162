SELECT symbol, date, daily_return_pct, volatility_20d FROM $daily_indicators

SELECT symbol, date, close, rsi_14 FROM $daily_indicators

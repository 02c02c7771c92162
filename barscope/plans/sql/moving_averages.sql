SELECT symbol, date, close, ma_5, ma_20, ma_50 FROM $daily_indicators

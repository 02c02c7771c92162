SELECT symbol, date, ma_5, ma_20, trend_signal FROM $daily_indicators

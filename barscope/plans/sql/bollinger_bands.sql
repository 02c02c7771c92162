SELECT symbol, date, ma_20, bb_upper, bb_lower FROM $daily_indicators

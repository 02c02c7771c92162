SELECT symbol, date, bb_width FROM $daily_indicators

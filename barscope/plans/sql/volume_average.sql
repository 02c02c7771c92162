SELECT symbol, date, volume, volume_ma20 FROM $daily_indicators

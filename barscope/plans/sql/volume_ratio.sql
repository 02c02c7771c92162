SELECT symbol, date, volume, volume_ratio FROM $daily_indicators

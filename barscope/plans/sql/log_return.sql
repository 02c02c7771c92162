SELECT symbol, date, close, log_return FROM $daily_indicators

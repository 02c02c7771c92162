SELECT symbol, date, open, gap_pct FROM $daily_indicators

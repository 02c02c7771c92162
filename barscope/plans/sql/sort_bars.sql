SELECT symbol, date, open, high, low, close, volume FROM $current_bars ORDER BY symbol, date

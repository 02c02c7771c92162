SELECT symbol, company, date, close, daily_return_pct, rsi_14, volatility_20d, volume_ratio,
       trend_signal
FROM $market_data

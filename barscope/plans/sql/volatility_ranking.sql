SELECT symbol, avg(volatility_20d) AS avg_volatility,
       row_number() OVER (ORDER BY avg_volatility DESC NULLS LAST, symbol) AS position
FROM $market_data
GROUP BY symbol

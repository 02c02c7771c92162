-- Each symbol's six statistics as a list, before any rounding.
SELECT symbol, company, count(*) AS trading_days,
       [avg(close), min(close), max(close), avg(daily_return_pct), avg(volatility_20d),
        avg(volume_ratio)] AS measures
FROM $market_data
GROUP BY ALL

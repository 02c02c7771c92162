SELECT symbol, replace(symbol, '.NS', '') AS label, count(*) AS bars,
       avg(daily_return_pct) AS mean_return,
       mean_return - 2 * stddev_samp(daily_return_pct) AS lower_band,
       mean_return + 2 * stddev_samp(daily_return_pct) AS upper_band
FROM $defined_returns
GROUP BY symbol

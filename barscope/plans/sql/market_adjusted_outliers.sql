WITH paired AS (
    SELECT *, median(daily_return_pct) OVER (PARTITION BY date) AS market_return
    FROM $defined_returns
), lines AS (
    SELECT symbol, regr_slope(daily_return_pct, market_return) AS beta,
           regr_intercept(daily_return_pct, market_return) AS alpha
    FROM paired
    GROUP BY symbol
    HAVING count(*) >= 20 AND stddev_samp(market_return) >= 1e-9
)
SELECT symbol, date, daily_return_pct, market_return, beta,
       daily_return_pct - alpha - beta * market_return AS residual
FROM paired JOIN lines USING (symbol)
WINDOW own AS (PARTITION BY symbol)
QUALIFY stddev_samp(residual) OVER own >= 1e-9
    AND abs(residual) > 2.5 * (1 + 1e-9) * stddev_samp(residual) OVER own

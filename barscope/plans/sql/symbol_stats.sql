WITH rounded AS (
    SELECT *, [sign(x) * floor((abs(x) + 1e-9) * 1e2 + 0.5) / 1e2 FOR x IN measures] AS two,
              [sign(x) * floor((abs(x) + 1e-9) * 1e4 + 0.5) / 1e4 FOR x IN measures] AS four
    FROM $symbol_measures
)
SELECT symbol, company, trading_days, two[1] AS avg_close, two[2] AS min_close, two[3] AS max_close,
       four[4] AS avg_daily_return, two[5] AS avg_volatility, two[6] AS avg_volume_ratio
FROM rounded

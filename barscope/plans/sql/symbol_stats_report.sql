WITH rounded AS (
    SELECT *, [CASE WHEN abs(x - (floor(x * 100) + 0.5) / 100) <= 1e-9
                    THEN 2 * ceil(floor(x * 100) / 2)
                    ELSE floor(x * 100 + 0.5) END / 100 FOR x IN measures] AS two
    FROM $symbol_measures
)
SELECT symbol, trading_days, two[1] AS avg_close, two[2] AS min_close, two[3] AS max_close,
       two[4] AS avg_daily_return, two[5] AS avg_volatility, two[6] AS avg_volume_ratio
FROM rounded

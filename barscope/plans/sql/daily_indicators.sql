-- The indicators of all current bars, those without a return included.
WITH series AS (
    SELECT symbol, date, open, high, low, close, volume, date AS place FROM $current_bars
)
SELECT * FROM $indicators

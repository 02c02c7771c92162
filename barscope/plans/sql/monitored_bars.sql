-- The current bars of the listed symbols within the dates of the run.
SELECT symbol, date, coalesce(company, symbol) AS company, open, high, low, close, volume
FROM $current_bars JOIN watchlist USING (symbol)
WHERE date BETWEEN DATE '2023-01-01' AND DATE '2025-03-10'

SELECT symbol, coalesce(company, symbol) AS company, max(date) AS last_date,
       arg_max(close, date) FILTER (close IS NOT NULL) AS close,
       arg_max(volume, date) FILTER (volume IS NOT NULL) AS volume
FROM $current_bars LEFT JOIN watchlist USING (symbol)
GROUP BY ALL

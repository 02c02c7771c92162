SELECT bars.*, coalesce(company, bars.symbol) AS company
FROM $sort_bars AS bars LEFT JOIN watchlist USING (symbol)

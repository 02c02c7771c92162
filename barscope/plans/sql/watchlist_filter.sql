SELECT * FROM $sort_bars WHERE symbol IN (SELECT symbol FROM watchlist)

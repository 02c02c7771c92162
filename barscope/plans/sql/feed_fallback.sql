SELECT *
FROM $current_feed_bars
WHERE symbol IN (SELECT symbol FROM watchlist)
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY close IS NULL, feed = 'backup') = 1

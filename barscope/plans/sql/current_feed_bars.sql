-- Each feed's current bar for each symbol and date.
SELECT symbol, date, feed, open, high, low, close, volume
FROM $union_feeds
WHERE symbol IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY feed, symbol, date ORDER BY received_at DESC, source_id DESC) = 1

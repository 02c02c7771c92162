SELECT l.symbol, date, coalesce(company, l.symbol) AS company, open, high, low, close, volume,
       adj_close, file_id
FROM $scan_ohlcv_csv AS l
JOIN quote_files USING (file_id)
JOIN watchlist ON watchlist.symbol = l.symbol
WHERE status = 'ok' AND date BETWEEN DATE '2023-01-01' AND DATE '2025-03-10'
QUALIFY row_number() OVER (
    PARTITION BY l.symbol, date ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1

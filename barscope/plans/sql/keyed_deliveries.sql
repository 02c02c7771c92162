-- The daily deliveries that name a symbol and a date, with non-finite prices as null.
SELECT bar_id, symbol, date,
       CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       CASE WHEN isfinite(close) THEN close END AS close,
       volume, received_at
FROM daily_bars
WHERE symbol IS NOT NULL AND date IS NOT NULL

SELECT symbol, date, close, volume, bar_id, received_at
FROM $keyed_deliveries
WHERE close IS NOT NULL AND date <= (received_at AT TIME ZONE 'UTC')::DATE
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY date DESC, received_at DESC, bar_id DESC) = 1

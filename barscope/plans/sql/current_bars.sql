-- The newest delivery for each symbol and date.
SELECT *
FROM $keyed_deliveries
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY received_at DESC, bar_id DESC) = 1

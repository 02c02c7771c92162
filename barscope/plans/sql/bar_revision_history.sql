WITH starts AS (
    SELECT *, (open, high, low, close, volume) AS numbers
    FROM (SELECT DISTINCT * FROM $keyed_deliveries)
    QUALIFY numbers IS DISTINCT FROM lag(numbers) OVER (
        PARTITION BY symbol, date ORDER BY received_at, bar_id)
)
SELECT symbol, date, (row_number() OVER bar)::INT AS version, bar_id, open, high, low, close,
       volume, received_at AS valid_from, lead(received_at) OVER bar AS valid_to
FROM starts
WINDOW bar AS (PARTITION BY symbol, date ORDER BY received_at, bar_id)

WITH zoned AS (
    SELECT *, CASE WHEN rsi_14 > 70 + 1e-6 THEN 'overbought'
                   WHEN rsi_14 < 30 - 1e-6 THEN 'oversold' END AS zone
    FROM $daily_indicators
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date)
              - row_number() OVER (PARTITION BY symbol, zone ORDER BY date) AS island
    FROM zoned
)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, zone, count(*) AS bars,
       CASE zone WHEN 'overbought' THEN max(rsi_14) ELSE min(rsi_14) END AS extreme_rsi
FROM islands
WHERE zone IS NOT NULL
GROUP BY symbol, zone, island

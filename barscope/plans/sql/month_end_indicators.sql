WITH bars AS (SELECT * FROM $market_data),
month_ends AS (
    SELECT max(date) AS as_of FROM trading_calendar WHERE is_open GROUP BY date_trunc('month', date)
), wanted AS (
    SELECT symbol, as_of
    FROM (SELECT symbol, min(date) AS first_date FROM bars GROUP BY symbol)
    JOIN month_ends ON as_of >= first_date
)
SELECT wanted.symbol, as_of, date, (as_of - date)::INT AS age_days, close, rsi_14, volatility_20d,
       volume_ratio, trend_signal
FROM wanted ASOF JOIN bars ON wanted.symbol = bars.symbol AND as_of >= date

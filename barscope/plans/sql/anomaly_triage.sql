WITH in_range AS (
    SELECT * FROM daily_bars WHERE date BETWEEN DATE '2023-01-01' AND DATE '2025-03-10'
), misprints AS (
    WITH daily_bars AS (SELECT * FROM in_range) SELECT symbol, date, factor FROM $bad_prints
), sessions AS (
    SELECT date, row_number() OVER (ORDER BY date) AS session FROM trading_calendar WHERE is_open
), checked AS (
    SELECT symbol, date,
           lag(date) OVER series AS previous_date,
           bool_or(factor IS NOT NULL OR close <= 0) OVER (series ROWS 1 PRECEDING) AS is_bad,
           session - lag(session) OVER series > 1 AS skips_sessions,
           count(close) OVER week = 5 AND min(close) OVER week = max(close) OVER week AS was_frozen
    FROM $monitored_bars LEFT JOIN misprints USING (symbol, date) LEFT JOIN sessions USING (date)
    WINDOW series AS (PARTITION BY symbol ORDER BY date),
           week AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
), splits AS (
    SELECT * FROM share_splits
    QUALIFY split_id = max(split_id) OVER (PARTITION BY symbol, ex_date)
        AND new_shares > 0 AND old_shares > 0 AND new_shares <> old_shares
)
SELECT symbol, date, daily_return_pct, anomaly_score, severity,
       CASE WHEN is_bad THEN 'bad_price'
            WHEN EXISTS (SELECT 1 FROM splits WHERE splits.symbol = checked.symbol
                         AND ex_date > previous_date AND ex_date <= checked.date) THEN 'split'
            WHEN skips_sessions OR was_frozen THEN 'stale_price'
            WHEN avg(is_anomaly::INT) OVER day >= 0.2 AND sum(is_anomaly::INT) OVER day >= 3
                THEN 'market_wide'
            ELSE 'own_event' END AS cause
FROM $rule_votes JOIN checked USING (symbol, date)
WINDOW day AS (PARTITION BY date)
QUALIFY is_anomaly

SELECT bar_id, symbol, date,
       CASE WHEN symbol IS NULL OR date IS NULL THEN 'missing_key'
            WHEN date > (received_at AT TIME ZONE 'UTC')::DATE THEN 'future_date'
            WHEN is_open IS NOT true THEN 'closed_day'
            WHEN (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
                  AND volume IS NOT NULL) IS NOT true THEN 'missing_value'
            WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR volume < 0 THEN 'bad_sign'
            WHEN open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high THEN 'bad_range'
            ELSE 'valid' END AS verdict,
       count(*) AS copies
FROM daily_bars LEFT JOIN trading_calendar USING (date)
GROUP BY ALL

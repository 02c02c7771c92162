SELECT arrival_day, count(*) AS deliveries,
       count(*) FILTER (delay IS NULL) AS keyless,
       count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay = 0) AS on_time,
       count(*) FILTER (delay > 0) AS late,
       max(delay)::INT AS max_delay_days
FROM (
    SELECT DISTINCT bar_id, (received_at AT TIME ZONE 'UTC')::DATE AS arrival_day,
           CASE WHEN symbol IS NOT NULL THEN arrival_day - date END AS delay
    FROM daily_bars
)
GROUP BY arrival_day

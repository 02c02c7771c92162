SELECT symbol,
       date_trunc('hour', bar_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS bars,
       first(open ORDER BY place) FILTER (open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       last(close ORDER BY place) FILTER (close IS NOT NULL) AS close,
       sum(volume)::BIGINT AS volume
FROM $distinct_ticks
GROUP BY ALL

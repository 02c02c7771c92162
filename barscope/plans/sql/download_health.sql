WITH downloads AS (
    SELECT q.symbol, file_id,
           count(*) FILTER (status = 'bad_file') AS bad_files,
           count(*) FILTER (status = 'ok') AS ok_lines,
           count(*) FILTER (status = 'bad_line') AS bad_lines,
           max(date) AS last_date,
           row_number() OVER (PARTITION BY q.symbol ORDER BY fetched_at DESC, file_id DESC) AS age
    FROM quote_files AS q LEFT JOIN $scan_ohlcv_csv USING (file_id)
    GROUP BY q.symbol, file_id, fetched_at
)
SELECT symbol,
       count(file_id) AS files,
       coalesce(sum(d.bad_files), 0)::BIGINT AS bad_files,
       coalesce(sum(d.ok_lines), 0)::BIGINT AS ok_lines,
       coalesce(sum(d.bad_lines), 0)::BIGINT AS bad_lines,
       max(d.last_date) AS last_date,
       CASE WHEN count(file_id) = 0 THEN 'never'
            WHEN bool_or(age = 1 AND d.ok_lines > 0) THEN 'fetched'
            ELSE 'unavailable' END AS state
FROM watchlist LEFT JOIN downloads AS d USING (symbol)
GROUP BY symbol

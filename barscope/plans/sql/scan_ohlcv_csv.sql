WITH files AS (
    SELECT file_id, symbol,
           string_split_regex(coalesce(body, ''), '\r?\n') AS lines,
           string_split(lines[1], ',') AS header,
           list_has_all(header, ['Date', 'Open', 'High', 'Low', 'Close', 'Volume'])
               AND len(list_distinct(header)) = len(header) AS is_readable
    FROM quote_files
), numbered AS (
    SELECT file_id, symbol, header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM files
    WHERE is_readable
), fields AS (
    SELECT *,
           string_split(line, ',') AS cells,
           cells[list_position(header, 'Date')] AS day,
           cells[list_position(header, 'Volume')] AS shares,
           [coalesce(cells[list_position(header, name)], '')
            FOR name IN ['Open', 'High', 'Low', 'Close', 'Adj Close']] AS prices
    FROM numbered
    WHERE line_no > 1 AND line <> ''
), judged AS (
    SELECT *,
           coalesce(
               len(cells) = len(header)
               AND regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND TRY_CAST(day AS DATE) >= DATE '0001-01-01'
               AND list_bool_and(
                   [regexp_full_match(price, '|null|-?[0-9]+(\.[0-9]+)?') FOR price IN prices])
               AND (shares IN ('', 'null')
                    OR regexp_full_match(shares, '-?[0-9]+')
                       AND TRY_CAST(shares AS BIGINT) IS NOT NULL),
               false) AS is_ok
    FROM fields
)
SELECT file_id, line_no::INT AS line_no, symbol, 'ok' AS status, TRY_CAST(day AS DATE) AS date,
       TRY_CAST(prices[1] AS DOUBLE) AS open, TRY_CAST(prices[2] AS DOUBLE) AS high,
       TRY_CAST(prices[3] AS DOUBLE) AS low, TRY_CAST(prices[4] AS DOUBLE) AS close,
       TRY_CAST(shares AS BIGINT) AS volume, TRY_CAST(prices[5] AS DOUBLE) AS adj_close
FROM judged WHERE is_ok
UNION ALL BY NAME
SELECT file_id, line_no::INT AS line_no, symbol, 'bad_line' AS status FROM judged WHERE NOT is_ok
UNION ALL BY NAME
SELECT file_id, 1 AS line_no, symbol, 'bad_file' AS status FROM files WHERE NOT is_readable

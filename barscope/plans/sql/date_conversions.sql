SELECT line_id, b.date AS written, u.date AS day, strftime(u.date, '%Y-%m-%d') AS iso_text,
       epoch(u.date)::BIGINT AS epoch_seconds
FROM backup_bars AS b JOIN $union_feeds AS u ON feed = 'backup' AND source_id = line_id

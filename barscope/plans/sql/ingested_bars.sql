SELECT * EXCLUDE (file_id) FROM $downloaded_bars

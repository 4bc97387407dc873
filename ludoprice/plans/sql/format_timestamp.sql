-- Stored update times rendered as report text.
SELECT game_id, last_update, strftime(last_update, '%Y-%m-%d %H:%M:%S') AS last_update_text
FROM game_rows

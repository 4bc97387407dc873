-- Games updated more than 30 days before 2024-03-01, oldest first, first 20.
SELECT game_id, title, last_update
FROM game_rows
WHERE last_update < TIMESTAMP '2024-03-01 00:00:00' - INTERVAL 30 DAY
ORDER BY last_update, game_id, title NULLS LAST
LIMIT 20

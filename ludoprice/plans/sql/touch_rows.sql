-- Stored games with the update time of the 20 stalest set to 2024-03-01.
WITH stale AS (
    SELECT game_id FROM game_rows
    WHERE last_update < TIMESTAMP '2024-03-01 00:00:00' - INTERVAL 30 DAY
    ORDER BY last_update, game_id, title NULLS LAST
    LIMIT 20
)
SELECT game_id, title, release_date, genres, platforms, rating, critic_score,
       CASE WHEN game_id IN (SELECT game_id FROM stale) THEN TIMESTAMP '2024-03-01 00:00:00'
            ELSE last_update END AS last_update
FROM game_rows

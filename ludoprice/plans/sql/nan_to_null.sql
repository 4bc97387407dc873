-- Stored games with NaN ratings turned into NULL.
SELECT game_id, title, release_date, genres, platforms,
       CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
       critic_score, last_update
FROM game_rows

-- Distinct stored games without any price row, best rated first, first 50.
WITH pairs AS (
    SELECT game_id, title, max(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS best_rating
    FROM game_rows GROUP BY game_id, title
)
SELECT game_id, title
FROM pairs
WHERE game_id NOT IN (SELECT game_id FROM price_rows)
ORDER BY best_rating DESC NULLS LAST, game_id, title NULLS LAST
LIMIT 50

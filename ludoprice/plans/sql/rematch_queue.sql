-- Games without a price row or with a stored score below 0.6, best rated first, first 50.
WITH pairs AS (
    SELECT game_id, title, max(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS best_rating
    FROM game_rows GROUP BY game_id, title
), flags AS (
    SELECT game_id, bool_or(coalesce(CAST(similarity_score AS DOUBLE) < 0.6, false)) AS low
    FROM price_rows GROUP BY game_id
)
SELECT p.game_id, p.title
FROM pairs p LEFT JOIN flags f ON f.game_id = p.game_id
WHERE f.low IS NULL OR f.low
ORDER BY p.best_rating DESC NULLS LAST, p.game_id, p.title NULLS LAST
LIMIT 50

-- The first 50 unpriced games with trimmed titles, blank titles dropped afterwards.
WITH pairs AS (
    SELECT game_id, title, max(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS best_rating
    FROM game_rows GROUP BY game_id, title
), head AS (
    SELECT game_id, title FROM pairs
    WHERE game_id NOT IN (SELECT game_id FROM price_rows)
    ORDER BY best_rating DESC NULLS LAST, game_id, title NULLS LAST
    LIMIT 50
), cleaned AS (
    SELECT game_id, regexp_replace(title, '^\s+|\s+$', '', 'g') AS title FROM head
)
SELECT game_id, title FROM cleaned WHERE title IS NOT NULL AND title <> ''

-- Totals, cursor, unpriced games, freshness, coverage and the advised next job.
WITH g AS (SELECT count(*) AS total_games, max(last_update) AS last_update FROM game_rows),
     p AS (SELECT count(*) AS total_prices FROM price_rows),
     c AS (SELECT CAST(coalesce(max(CASE WHEN id = 1 THEN last_page END), 0) AS INTEGER) AS last_page
           FROM ingest_cursor),
     u AS (SELECT count(DISTINCT game_id) AS unpriced FROM game_rows
           WHERE game_id NOT IN (SELECT game_id FROM price_rows))
SELECT g.total_games, p.total_prices, c.last_page, u.unpriced, g.last_update,
       CAST(p.total_prices AS DOUBLE) / greatest(g.total_games, 1) AS coverage,
       u.unpriced > 50 AS advise_pricing,
       g.total_games < 1000 AS advise_ingest
FROM g, p, c, u

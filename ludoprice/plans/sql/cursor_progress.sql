-- Next page, running total and the estimated id range of the last page (40 per page).
WITH c AS (
    SELECT coalesce(max(CASE WHEN id = 1 THEN last_page END), 0) AS last_page,
           coalesce(max(CASE WHEN id = 1 THEN total_games_extracted END), 0) AS total
    FROM ingest_cursor
)
SELECT CAST(last_page + 1 AS INTEGER) AS next_page, CAST(total AS INTEGER) AS total,
       CAST((last_page - 1) * 40 AS INTEGER) AS range_start, CAST(last_page * 40 AS INTEGER) AS range_end
FROM c

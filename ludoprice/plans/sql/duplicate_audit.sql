-- Rows, distinct ids and repeats of the stored catalog, price rows and latest update.
SELECT count(*) AS total_rows,
       count(DISTINCT game_id) AS distinct_ids,
       count(*) - count(DISTINCT game_id) AS duplicates,
       (SELECT count(*) FROM price_rows) AS total_prices,
       max(last_update) AS last_update
FROM game_rows

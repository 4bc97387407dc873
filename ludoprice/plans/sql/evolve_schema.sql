-- A price table stored without scores, given the score column as NULL.
SELECT game_id, title, price_label, shop, url, last_update, CAST(NULL AS DECIMAL(4, 3)) AS similarity_score
FROM price_rows

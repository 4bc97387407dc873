-- Games, price rows and price rows carrying a score.
SELECT (SELECT count(*) FROM game_rows) AS games, count(*) AS prices, count(similarity_score) AS scored
FROM price_rows

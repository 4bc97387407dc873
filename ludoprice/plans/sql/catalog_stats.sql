-- Game and price counts, latest update as text, and the score summary.
SELECT (SELECT count(*) FROM game_rows) AS total_games,
       count(*) AS total_prices,
       (SELECT strftime(max(last_update), '%Y-%m-%d %H:%M:%S') FROM game_rows) AS last_extraction,
       true AS similarity_support,
       count(similarity_score) AS scored,
       coalesce(avg(CAST(similarity_score AS DOUBLE)), 0.0) AS mean_score,
       count_if(similarity_score >= 0.8) AS high,
       count_if(similarity_score >= 0.6 AND similarity_score < 0.8) AS medium,
       count_if(similarity_score < 0.6) AS low
FROM price_rows

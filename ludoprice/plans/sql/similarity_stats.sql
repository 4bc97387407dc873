-- Count, mean and bands of the stored match scores.
SELECT true AS similarity_support,
       count(similarity_score) AS scored,
       coalesce(avg(CAST(similarity_score AS DOUBLE)), 0.0) AS mean_score,
       count_if(similarity_score >= 0.8) AS high,
       count_if(similarity_score >= 0.6 AND similarity_score < 0.8) AS medium,
       count_if(similarity_score < 0.6) AS low
FROM price_rows

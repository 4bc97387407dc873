-- Four-tier and three-tier labels of stored match scores.
SELECT game_id, similarity_score,
       CASE WHEN similarity_score IS NULL THEN NULL
            WHEN similarity_score >= 0.8 THEN 'excellent'
            WHEN similarity_score >= 0.6 THEN 'good'
            WHEN similarity_score >= 0.4 THEN 'fair'
            ELSE 'poor' END AS tier4,
       CASE WHEN similarity_score IS NULL THEN NULL
            WHEN similarity_score >= 0.8 THEN 'high'
            WHEN similarity_score >= 0.6 THEN 'medium'
            ELSE 'low' END AS tier3
FROM price_rows

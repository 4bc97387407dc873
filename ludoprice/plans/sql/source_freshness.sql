-- Per price source: games answered, usable latest answers, and answer ages in whole elapsed hours at 2024-03-01.
WITH unioned AS (
    SELECT 'aggregator' AS source, game_id, request_id, requested_at, status,
           status = 200 AND coalesce(json_valid(body), false) AS ok
    FROM search_responses
    UNION ALL
    SELECT 'deal_site', game_id, request_id, requested_at, status,
           status = 200 AND coalesce(json_valid(search_body), false)
    FROM deal_responses
    UNION ALL
    SELECT 'storefront', game_id, request_id, requested_at, status,
           status = 200 AND coalesce(json_valid(search_body), false)
    FROM storefront_responses
), latest AS (
    SELECT * FROM unioned
    QUALIFY row_number() OVER (PARTITION BY source, game_id ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT source,
       count(*) AS games,
       count_if(ok) AS usable_games,
       min(requested_at) AS oldest_answer,
       max(requested_at) AS newest_answer,
       avg(age_hours) AS mean_age_hours,
       count_if(age_hours > 168) AS stale_games
FROM (SELECT *, floor((epoch_us(TIMESTAMP '2024-03-01 00:00:00') - epoch_us(requested_at)) / 3600000000.0)
                AS age_hours
      FROM latest)
GROUP BY source

-- The most recent search response per source and game, by request time then request id.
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
)
SELECT source, game_id, request_id, requested_at, status, ok
FROM unioned
QUALIFY row_number() OVER (PARTITION BY source, game_id ORDER BY requested_at DESC, request_id DESC) = 1

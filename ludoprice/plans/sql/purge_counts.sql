-- Rows removed per placeholder rule, each row credited to its first matching rule.
WITH flagged AS (
    SELECT CASE WHEN coalesce(shop = 'TestShop', false) THEN 'test_shop'
                WHEN coalesce(contains(url, 'example.com'), false) THEN 'example_url'
                WHEN coalesce(similarity_score = 0.700, false) THEN 'score_0700' END AS rule
    FROM price_rows
)
SELECT r.rule, count(f.rule) AS deleted
FROM (VALUES ('test_shop'), ('example_url'), ('score_0700')) AS r(rule)
LEFT JOIN flagged f ON f.rule = r.rule
GROUP BY r.rule

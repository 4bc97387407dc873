-- Price rows that match none of the three placeholder rules.
SELECT *
FROM price_rows
WHERE NOT (coalesce(shop = 'TestShop', false)
           OR coalesce(contains(url, 'example.com'), false)
           OR coalesce(similarity_score = 0.700, false))

-- The five shops with most price rows.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, shop) AS INTEGER) AS rank, shop, count(*) AS row_count
FROM price_rows
WHERE shop IS NOT NULL
GROUP BY shop
ORDER BY rank
LIMIT 5

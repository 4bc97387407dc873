-- Price rows and distinct non-NULL shops.
SELECT count(*) AS price_rows_count, count(DISTINCT shop) AS distinct_shops FROM price_rows

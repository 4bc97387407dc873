-- Every landed catalog fetch of a page beyond the stored cursor.
SELECT fetch_id, page, fetched_at, status, body
FROM catalog_pages
WHERE page > coalesce((SELECT max(last_page) FROM ingest_cursor WHERE id = 1), 0)

-- Every new film with its page of 100 and position in the page.
WITH cur AS (SELECT * FROM sync_state),
all_rows AS (
  SELECT 'film_work' AS source, id, updated_at FROM film_work
  UNION ALL SELECT 'person', id, updated_at FROM person
  UNION ALL SELECT 'genre', id, updated_at FROM genre
),
new_rows AS (
  SELECT r.source, r.id, r.updated_at
  FROM all_rows r LEFT JOIN cur c ON c.source = r.source
  WHERE r.updated_at IS NOT NULL
    AND (c.source IS NULL OR r.updated_at > c.updated_at
         OR (r.updated_at = c.updated_at AND c.last_id IS NOT NULL AND r.id > c.last_id))
),
ranked AS (
  SELECT id, updated_at, row_number() OVER (ORDER BY updated_at, id) AS r
  FROM new_rows WHERE source = 'film_work'
)
SELECT id, updated_at, CAST((r - 1) // 100 + 1 AS INTEGER) AS page,
       CAST(r - 100 * ((r - 1) // 100) AS INTEGER) AS pos
FROM ranked

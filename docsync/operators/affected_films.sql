-- Films to rebuild in a cycle with their sorted distinct causes.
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
causes AS (
  SELECT id, 'film' AS cause FROM new_rows WHERE source = 'film_work'
  UNION ALL
  SELECT l.film_work_id, 'person' FROM person_film_work l JOIN new_rows n ON n.source = 'person' AND n.id = l.person_id
  UNION ALL
  SELECT l.film_work_id, 'genre' FROM genre_film_work l JOIN new_rows n ON n.source = 'genre' AND n.id = l.genre_id
),
affected AS (
  SELECT c.id, list_sort(list(DISTINCT c.cause)) AS causes
  FROM causes c WHERE c.id IN (SELECT id FROM film_work) GROUP BY c.id
)
SELECT id, causes FROM affected

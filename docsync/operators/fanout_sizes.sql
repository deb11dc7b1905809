-- Distinct present films reached by each changed person and genre.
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
)
SELECT 'person' AS source, n.id AS entity_id,
       CAST(count(DISTINCT CASE WHEN l.film_work_id IN (SELECT id FROM film_work) THEN l.film_work_id END) AS BIGINT) AS films
FROM new_rows n LEFT JOIN person_film_work l ON l.person_id = n.id
WHERE n.source = 'person' GROUP BY n.id
UNION ALL
SELECT 'genre', n.id,
       CAST(count(DISTINCT CASE WHEN l.film_work_id IN (SELECT id FROM film_work) THEN l.film_work_id END) AS BIGINT)
FROM new_rows n LEFT JOIN genre_film_work l ON l.genre_id = n.id
WHERE n.source = 'genre' GROUP BY n.id

-- Films reached by upserts of the log, with their sorted distinct causes.
WITH ups AS (SELECT DISTINCT source, entity_id FROM change_log WHERE op = 'upsert'),
causes AS (
  SELECT entity_id AS id, 'film' AS cause FROM ups WHERE source = 'film_work'
  UNION ALL SELECT l.film_work_id, 'person' FROM person_film_work l JOIN ups u ON u.source = 'person' AND u.entity_id = l.person_id
  UNION ALL SELECT l.film_work_id, 'genre' FROM genre_film_work l JOIN ups u ON u.source = 'genre' AND u.entity_id = l.genre_id
)
SELECT id, list_sort(list(DISTINCT cause)) AS causes FROM causes
WHERE id IN (SELECT id FROM film_work) GROUP BY id

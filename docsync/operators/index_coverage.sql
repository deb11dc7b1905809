-- Films not in the index, and index documents without a film.
SELECT id, 'missing' AS status FROM film_work WHERE id NOT IN (SELECT id FROM movie_index)
UNION ALL
SELECT id, 'orphan' FROM movie_index WHERE id NOT IN (SELECT id FROM film_work)

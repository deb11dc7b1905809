-- Films left-joined to genre links and genres.
SELECT f.id, g.id AS genre_id, g.name
FROM film_work f
LEFT JOIN genre_film_work l ON l.film_work_id = f.id
LEFT JOIN genre g ON g.id = l.genre_id

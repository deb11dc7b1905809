-- Documents per non-null genre name.
SELECT g.name AS genre, CAST(count(DISTINCT f.id) AS BIGINT) AS documents
FROM film_work f JOIN genre_film_work l ON l.film_work_id = f.id JOIN genre g ON g.id = l.genre_id
WHERE g.name IS NOT NULL GROUP BY g.name

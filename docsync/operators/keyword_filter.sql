-- Films with a genre named exactly 'Drama' and a 32-bit rating in [7.0, 9.0].
SELECT f.id, f.title, f.rating AS imdb_rating FROM film_work f
WHERE CAST(f.rating AS FLOAT) BETWEEN CAST(7.0 AS FLOAT) AND CAST(9.0 AS FLOAT)
  AND f.id IN (SELECT l.film_work_id FROM genre_film_work l JOIN genre g ON g.id = l.genre_id WHERE g.name = 'Drama')

-- Distinct (film, genre name); null for a missing genre or a film without genre links.
SELECT DISTINCT f.id, g.name AS genre
FROM film_work f
LEFT JOIN genre_film_work l ON l.film_work_id = f.id
LEFT JOIN genre g ON g.id = l.genre_id

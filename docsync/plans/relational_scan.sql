-- Row counts of the five catalogue tables.
SELECT 'film_work' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM film_work
UNION ALL SELECT 'person', count(*) FROM person
UNION ALL SELECT 'genre', count(*) FROM genre
UNION ALL SELECT 'person_film_work', count(*) FROM person_film_work
UNION ALL SELECT 'genre_film_work', count(*) FROM genre_film_work

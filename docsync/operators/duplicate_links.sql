-- Link rows occurring more than once.
SELECT 'person_film_work' AS link_table, film_work_id, person_id AS target_id, role, CAST(count(*) AS BIGINT) AS copies
FROM person_film_work GROUP BY film_work_id, person_id, role HAVING count(*) >= 2
UNION ALL
SELECT 'genre_film_work', film_work_id, genre_id, CAST(NULL AS VARCHAR), CAST(count(*) AS BIGINT)
FROM genre_film_work GROUP BY film_work_id, genre_id HAVING count(*) >= 2

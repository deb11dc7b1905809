-- Role values other than exactly actor, writer and director.
SELECT role, CAST(count(*) AS BIGINT) AS links, CAST(count(DISTINCT film_work_id) AS BIGINT) AS films,
       CAST(count(DISTINCT person_id) AS BIGINT) AS people
FROM person_film_work WHERE role IS NULL OR role NOT IN ('actor', 'writer', 'director') GROUP BY role

-- Distinct link rows whose film or target is missing.
WITH l AS (
  SELECT 'person_film_work' AS link_table, film_work_id, person_id AS target_id, role,
         person_id IN (SELECT id FROM person) AS has_target, count(*) AS copies
  FROM person_film_work GROUP BY film_work_id, person_id, role
  UNION ALL
  SELECT 'genre_film_work', film_work_id, genre_id, CAST(NULL AS VARCHAR),
         genre_id IN (SELECT id FROM genre), count(*)
  FROM genre_film_work GROUP BY film_work_id, genre_id
), m AS (
  SELECT *, list_filter([CASE WHEN film_work_id NOT IN (SELECT id FROM film_work) THEN 'film' END,
                         CASE WHEN NOT has_target THEN 'target' END], lambda x: x IS NOT NULL) AS missing
  FROM l
)
SELECT link_table, film_work_id, target_id, role, missing, CAST(copies AS BIGINT) AS copies
FROM m WHERE len(missing) > 0

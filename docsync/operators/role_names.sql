-- Distinct (film, role, name) over document roles, films present only.
SELECT DISTINCT l.film_work_id AS id, l.role, p.full_name AS name
FROM person_film_work l LEFT JOIN person p ON p.id = l.person_id
WHERE l.role IN ('actor', 'writer', 'director') AND l.film_work_id IN (SELECT id FROM film_work)

-- Films left-joined to person links and people, all roles kept.
SELECT f.id, l.role, p.id AS person_id, p.full_name
FROM film_work f
LEFT JOIN person_film_work l ON l.film_work_id = f.id
LEFT JOIN person p ON p.id = l.person_id

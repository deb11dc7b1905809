-- Names carried by two or more people.
SELECT full_name, CAST(count(*) AS BIGINT) AS people, list_sort(list(id)) AS ids
FROM person WHERE full_name IS NOT NULL GROUP BY full_name HAVING count(*) >= 2

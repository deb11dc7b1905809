-- film_work rows named by a film_work change in the log.
SELECT * FROM film_work
WHERE id IN (SELECT entity_id FROM change_log WHERE source = 'film_work')

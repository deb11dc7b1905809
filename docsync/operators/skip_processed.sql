-- Film ids with a change committed after the film cursor time whose version is not handled yet.
WITH t AS (SELECT updated_at FROM sync_state WHERE source = 'film_work'),
films AS (SELECT entity_id, updated_at, committed_at FROM change_log WHERE source = 'film_work' AND op = 'upsert'),
handled AS (SELECT DISTINCT entity_id, updated_at FROM films WHERE committed_at <= (SELECT updated_at FROM t)),
candidates AS (SELECT DISTINCT entity_id, updated_at FROM films
               WHERE (SELECT count(*) FROM t) = 0 OR committed_at > (SELECT updated_at FROM t))
SELECT DISTINCT c.entity_id AS id FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM handled h WHERE h.entity_id = c.entity_id AND h.updated_at = c.updated_at)

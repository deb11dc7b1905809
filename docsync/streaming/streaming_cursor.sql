-- Per source, the greatest upsert (updated_at, entity_id).
SELECT source, max(updated_at) AS updated_at,
       max(entity_id) FILTER (WHERE (source, updated_at) IN (
           SELECT (source, max(updated_at)) FROM change_log WHERE op = 'upsert' GROUP BY source)) AS last_id
FROM change_log WHERE op = 'upsert' GROUP BY source

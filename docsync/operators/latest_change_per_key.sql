-- Newest version per (source, entity_id): greatest updated_at, then change_id.
SELECT change_id, source, entity_id, op, updated_at, committed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY source, entity_id ORDER BY updated_at DESC, change_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM change_log)
) WHERE rn = 1

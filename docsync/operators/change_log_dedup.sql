-- One row per change_id.
SELECT DISTINCT change_id, source, entity_id, op, updated_at, committed_at FROM change_log

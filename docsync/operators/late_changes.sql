-- Upserts not greater than the greatest (updated_at, entity_id) committed before them in their source.
WITH r AS (SELECT DISTINCT change_id, source, entity_id, updated_at, committed_at FROM change_log WHERE op = 'upsert'),
w AS (
  SELECT *, max({'u': updated_at, 'e': entity_id}) OVER (
      PARTITION BY source ORDER BY committed_at, change_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM r
)
SELECT change_id, source, entity_id, updated_at, committed_at, seen.u AS seen_updated_at
FROM w WHERE seen IS NOT NULL AND {'u': updated_at, 'e': entity_id} <= seen

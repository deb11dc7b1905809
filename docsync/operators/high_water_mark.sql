-- Next cursor per source: newest new updated_at with the greatest id at it, else unchanged.
WITH cur AS (SELECT * FROM sync_state),
all_rows AS (
  SELECT 'film_work' AS source, id, updated_at FROM film_work
  UNION ALL SELECT 'person', id, updated_at FROM person
  UNION ALL SELECT 'genre', id, updated_at FROM genre
),
new_rows AS (
  SELECT r.source, r.id, r.updated_at
  FROM all_rows r LEFT JOIN cur c ON c.source = r.source
  WHERE r.updated_at IS NOT NULL
    AND (c.source IS NULL OR r.updated_at > c.updated_at
         OR (r.updated_at = c.updated_at AND c.last_id IS NOT NULL AND r.id > c.last_id))
),
top AS (SELECT source, max(updated_at) AS ts FROM new_rows GROUP BY source),
top_id AS (
  SELECT n.source, t.ts, max(n.id) AS last_id
  FROM new_rows n JOIN top t ON n.source = t.source AND n.updated_at = t.ts
  GROUP BY n.source, t.ts
)
SELECT s.source, coalesce(t.ts, s.updated_at) AS updated_at,
       CASE WHEN t.ts IS NULL THEN s.last_id ELSE t.last_id END AS last_id
FROM sync_state s LEFT JOIN top_id t ON t.source = s.source

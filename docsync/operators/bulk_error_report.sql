-- Failed bulk items by error type, and whole responses that failed (non-2xx status, or a
-- body that is null, not JSON or not a JSON object).
WITH parsed AS (
  SELECT response_id, http_status,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM bulk_response
),
r AS (
  SELECT response_id, j,
         http_status BETWEEN 200 AND 299 AND coalesce(json_type(j) = 'OBJECT', false) AS ok
  FROM parsed
),
item_lists AS (
  SELECT response_id, json_extract(j, '$.items') AS list FROM r WHERE ok
),
items AS (
  SELECT response_id, unnest(CAST(list AS JSON[])) AS item,
         generate_subscripts(CAST(list AS JSON[]), 1) AS i
  FROM item_lists WHERE coalesce(json_type(list) = 'ARRAY', false)
),
actions AS (
  SELECT response_id, i, item, unnest(json_keys(item)) AS action,
         generate_subscripts(json_keys(item), 1) AS k
  FROM items WHERE json_type(item) = 'OBJECT'
),
errors AS (
  SELECT response_id, i, k, json_extract(item, '$."' || action || '".error') AS err
  FROM actions
),
first_error AS (
  SELECT response_id, arg_min(json_extract_string(err, '$.type'), k) AS error_type
  FROM errors WHERE json_type(err) = 'OBJECT'
  GROUP BY response_id, i
)
SELECT error_type, CAST(count(*) AS BIGINT) AS items, CAST(count(DISTINCT response_id) AS BIGINT) AS responses
FROM first_error GROUP BY error_type
UNION ALL
SELECT 'response_failed', CAST(0 AS BIGINT), CAST(count(DISTINCT response_id) AS BIGINT)
FROM r WHERE NOT coalesce(ok, false) HAVING count(*) > 0

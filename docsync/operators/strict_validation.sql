-- Verdict per submission against the strict document mapping: the first reason that applies
-- of malformed, not_object, unknown_field, wrong_type; valid when none does.
WITH parsed AS (
  SELECT submission_id,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN CAST(payload AS JSON) END AS j,
         payload IS NULL OR NOT json_valid(payload) AS malformed
  FROM doc_submission
),
obj AS (
  SELECT *, NOT malformed AND json_type(j) <> 'OBJECT' AS not_object,
         CASE WHEN NOT malformed AND json_type(j) = 'OBJECT' THEN j END AS o
  FROM parsed
),
-- A field value as a list of elements: the list itself, or one lone value.
elems AS (
  SELECT submission_id, f,
         CASE WHEN json_type(v) = 'ARRAY' THEN CAST(v AS JSON[]) ELSE [v] END AS es
  FROM (SELECT submission_id, f, json_extract(o, '$."' || f || '"') AS v
        FROM obj, unnest(['genres', 'directors_names', 'actors_names', 'writers_names',
                          'directors', 'actors', 'writers']) AS t(f)
        WHERE o IS NOT NULL)
  WHERE v IS NOT NULL AND json_type(v) <> 'NULL'
),
flags AS (
  SELECT submission_id,
    bool_or(f IN ('directors', 'actors', 'writers') AND len(list_filter(es, lambda e:
        json_type(e) = 'OBJECT' AND len(list_filter(json_keys(e), lambda k: k NOT IN ('id', 'name'))) > 0)) > 0)
      AS unknown_nested,
    bool_or(f NOT IN ('directors', 'actors', 'writers') AND len(list_filter(es, lambda e:
        json_type(e) IN ('OBJECT', 'ARRAY'))) > 0)
    OR bool_or(f IN ('directors', 'actors', 'writers') AND len(list_filter(es, lambda e:
        json_type(e) NOT IN ('OBJECT', 'NULL')
        OR (json_type(e) = 'OBJECT' AND (coalesce(json_type(json_extract(e, '$.id')) IN ('OBJECT', 'ARRAY'), false)
                                         OR coalesce(json_type(json_extract(e, '$.name')) IN ('OBJECT', 'ARRAY'), false))))) > 0)
      AS wrong_list
  FROM elems GROUP BY submission_id
),
judged AS (
  SELECT b.submission_id, b.malformed, b.not_object,
         b.o IS NOT NULL AND (len(list_filter(json_keys(b.o), lambda k: k NOT IN (
             'id', 'imdb_rating', 'genres', 'title', 'description', 'directors_names', 'actors_names',
             'writers_names', 'directors', 'actors', 'writers'))) > 0 OR coalesce(fl.unknown_nested, false))
           AS unknown_field,
         b.o IS NOT NULL AND (
           coalesce(json_type(json_extract(b.o, '$.id')) IN ('OBJECT', 'ARRAY'), false)
           OR coalesce(json_type(json_extract(b.o, '$.title')) IN ('OBJECT', 'ARRAY'), false)
           OR coalesce(json_type(json_extract(b.o, '$.description')) IN ('OBJECT', 'ARRAY'), false)
           OR coalesce(json_type(json_extract(b.o, '$.imdb_rating')) IN ('OBJECT', 'ARRAY', 'BOOLEAN'), false)
           OR (coalesce(json_type(json_extract(b.o, '$.imdb_rating')) = 'VARCHAR', false)
               AND TRY_CAST(json_extract_string(b.o, '$.imdb_rating') AS DOUBLE) IS NULL)
           OR coalesce(fl.wrong_list, false)) AS wrong_type,
         CASE WHEN json_type(json_extract(b.o, '$.id')) = 'VARCHAR' THEN json_extract_string(b.o, '$.id') END AS id
  FROM obj b LEFT JOIN flags fl ON fl.submission_id = b.submission_id
),
reasons AS (
  SELECT submission_id, id,
         CASE WHEN malformed THEN 'malformed' WHEN not_object THEN 'not_object'
              WHEN unknown_field THEN 'unknown_field' WHEN wrong_type THEN 'wrong_type' END AS reason
  FROM judged
)
SELECT submission_id, id, reason IS NULL AS valid, reason FROM reasons

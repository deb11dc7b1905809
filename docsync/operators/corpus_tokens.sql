-- Lowercase word tokens of titles and descriptions with their 0-based positions.
WITH t AS (
  SELECT id, 'title' AS field, regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+(?:[''’.][\p{L}\p{M}\p{Nd}]+)*') AS toks FROM film_work
  UNION ALL
  SELECT id, 'description', regexp_extract_all(lower(description), '[\p{L}\p{M}\p{Nd}]+(?:[''’.][\p{L}\p{M}\p{Nd}]+)*') FROM film_work
),
tokens AS (
  SELECT id, field, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS token
  FROM t WHERE toks IS NOT NULL AND len(toks) > 0
)
SELECT id, field, pos, token FROM tokens

-- Documents ranked by raw title (code point order, nulls last), then id.
SELECT id, title, CAST(row_number() OVER (ORDER BY title NULLS LAST, id) AS BIGINT) AS rank FROM film_work

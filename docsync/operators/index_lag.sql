-- Index documents whose film row was updated after the document was indexed.
SELECT m.id, m.indexed_at, f.updated_at,
       (epoch_us(f.updated_at) - epoch_us(m.indexed_at)) / 1000000.0 AS behind_seconds
FROM movie_index m JOIN film_work f ON f.id = m.id
WHERE f.updated_at > m.indexed_at

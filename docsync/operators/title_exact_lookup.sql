-- Films whose title equals a request text exactly.
SELECT q.query_id, f.id FROM search_request q JOIN film_work f ON f.title = q.query_text

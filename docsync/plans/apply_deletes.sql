-- The index without documents of films the log reports deleted and film_work no longer holds.
SELECT id, imdb_rating, genres, title, description, directors_names, actors_names, writers_names,
       directors, actors, writers
FROM movie_index
WHERE id NOT IN (SELECT entity_id FROM change_log WHERE source = 'film_work' AND op = 'delete'
                 AND entity_id NOT IN (SELECT id FROM film_work))

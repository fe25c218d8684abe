-- uses: warehouse_prelude
SELECT 'check_film_count' AS check_name, e AS expected, a AS actual, e = a AS passed
FROM (SELECT count(id_imdb) AS e FROM staged_movies WHERE release_date IS NOT NULL),
     (SELECT count(film_id) AS a FROM dim_films)

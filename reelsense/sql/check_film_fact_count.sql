-- uses: warehouse_prelude
SELECT 'check_film_fact_count' AS check_name, e AS expected, a AS actual, e = a AS passed
FROM (SELECT count(*) AS e FROM dim_films f JOIN dim_reviews r ON f.film_id = r.film_id),
     (SELECT count(*) AS a FROM fact_film)

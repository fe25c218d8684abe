-- uses: warehouse_prelude
SELECT 'check_films_in_facts' AS check_name, CAST(0 AS BIGINT) AS expected, a AS actual, a = 0 AS passed
FROM (SELECT count(*) AS a FROM dim_films f JOIN dim_reviews r ON f.film_id = r.film_id
      WHERE f.film_id NOT IN (SELECT film_id FROM fact_film))

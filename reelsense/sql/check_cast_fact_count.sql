-- uses: warehouse_prelude
SELECT 'check_cast_fact_count' AS check_name, e AS expected, a AS actual, e = a AS passed
FROM (SELECT count(*) AS e FROM dim_cast c JOIN dim_reviews r ON c.film_id = r.film_id),
     (SELECT count(*) AS a FROM fact_cast)

-- uses: warehouse_prelude
ref AS (SELECT DISTINCT c.cast_id FROM dim_cast c JOIN dim_reviews r ON c.film_id = r.film_id),
hit AS (SELECT cast_id FROM ref INTERSECT SELECT cast_id FROM fact_cast)
SELECT 'check_cast_in_cast_fact' AS check_name, (SELECT count(*) FROM ref) AS expected,
       (SELECT count(*) FROM hit) AS actual,
       (SELECT count(*) FROM ref) = (SELECT count(*) FROM hit) AS passed

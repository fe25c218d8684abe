-- uses: warehouse_prelude
ref AS (SELECT DISTINCT review_id FROM dim_reviews),
hit AS (SELECT review_id FROM ref INTERSECT SELECT review_id FROM fact_film)
SELECT 'check_reviews_in_film_fact' AS check_name, (SELECT count(*) FROM ref) AS expected,
       (SELECT count(*) FROM hit) AS actual,
       (SELECT count(*) FROM ref) = (SELECT count(*) FROM hit) AS passed

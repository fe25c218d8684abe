-- uses: warehouse_prelude
SELECT 'check_reviews_in_facts' AS check_name, CAST(0 AS BIGINT) AS expected, a AS actual, a = 0 AS passed
FROM (SELECT count(*) AS a FROM dim_reviews WHERE review_id NOT IN (SELECT review_id FROM fact_film))

-- uses: warehouse_prelude
SELECT 'check_review_count' AS check_name, e AS expected, a AS actual, e = a AS passed
FROM (SELECT count(id) AS e FROM staged_reviews), (SELECT count(review_id) AS a FROM dim_reviews)

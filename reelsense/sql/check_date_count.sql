-- uses: warehouse_prelude
SELECT 'check_date_count' AS check_name, e AS expected, a AS actual, e = a AS passed
FROM (SELECT count(DISTINCT release_date) AS e FROM staged_movies), (SELECT count(date_id) AS a FROM dim_dates)

-- uses: warehouse_prelude
SELECT 'check_cast_in_facts' AS check_name, CAST(0 AS BIGINT) AS expected, a AS actual, a = 0 AS passed
FROM (SELECT count(*) AS a FROM dim_cast c JOIN dim_reviews r ON c.film_id = r.film_id
      WHERE c.cast_id NOT IN (SELECT cast_id FROM fact_cast))

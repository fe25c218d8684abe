-- uses: warehouse_prelude
classes AS (SELECT review_sentiment_class AS c FROM fact_film UNION SELECT review_sentiment_class FROM fact_cast)
SELECT 'check_class_domain' AS check_name,
       coalesce(list_sort(list(c) FILTER (WHERE c IS NOT NULL)), []) AS classes,
       coalesce(list_sort(list(c) FILTER (WHERE c IS NOT NULL)), []) = [-1, 1]
       AND count(*) FILTER (WHERE c IS NULL) = 0 AS passed
FROM classes

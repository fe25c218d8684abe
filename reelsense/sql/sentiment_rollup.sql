-- uses: warehouse_prelude
SELECT CASE grouping(d.year, d.month, d.day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total' END AS level,
       d.year, d.month, d.day, count(*) AS reviews,
       count(*) FILTER (WHERE f.review_sentiment_class = 1) AS positives,
       count(*) FILTER (WHERE f.review_sentiment_class = -1) AS negatives,
       CAST(sum(f.review_sentiment_class) AS BIGINT) AS sentiment
FROM fact_film f JOIN dim_dates d ON f.date_id = d.date_id
GROUP BY ROLLUP (d.year, d.month, d.day)
HAVING count(*) > 0

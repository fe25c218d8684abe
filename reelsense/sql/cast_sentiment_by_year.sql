-- uses: warehouse_prelude
SELECT CAST(year(f.date_id) AS INTEGER) AS year, c.full_name,
       CAST(sum(f.review_sentiment_class) AS BIGINT) AS sentiment
FROM fact_cast f JOIN dim_cast c ON f.cast_id = c.cast_id
GROUP BY 1, 2

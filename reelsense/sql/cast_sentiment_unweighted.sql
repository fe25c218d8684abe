-- uses: warehouse_prelude
SELECT n.full_name, CAST(sum(f.review_sentiment_class) AS BIGINT) AS sentiment
FROM fact_cast f JOIN (SELECT DISTINCT cast_id, full_name FROM dim_cast) n ON f.cast_id = n.cast_id
GROUP BY n.full_name

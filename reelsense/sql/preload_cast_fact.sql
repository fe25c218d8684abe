-- uses: warehouse_prelude
SELECT date_id, cast_id, review_id, CAST(0 AS INTEGER) AS review_sentiment_class FROM fact_cast

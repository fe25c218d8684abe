-- uses: warehouse_prelude
SELECT date_id, film_id, review_id, CAST(0 AS INTEGER) AS review_sentiment_class FROM fact_film

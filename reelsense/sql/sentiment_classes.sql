-- uses: warehouse_prelude
SELECT review_sentiment_class FROM fact_film
UNION
SELECT review_sentiment_class FROM fact_cast

-- uses: warehouse_prelude
SELECT title, sentiment, normalized_sentiment
FROM film_sentiment_normalized
ORDER BY sentiment DESC, title ASC NULLS LAST
LIMIT 1

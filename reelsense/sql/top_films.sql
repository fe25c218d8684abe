-- uses: warehouse_prelude
SELECT CAST(row_number() OVER (ORDER BY sentiment DESC, title ASC NULLS LAST) AS INTEGER) AS rank,
       title, sentiment, normalized_sentiment
FROM film_sentiment_normalized
QUALIFY rank <= 10

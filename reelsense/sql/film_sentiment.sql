-- uses: warehouse_prelude
SELECT * FROM film_sentiment

-- uses: warehouse_prelude
-- Once the whole review table has arrived, the running sums equal the batch sums per title.
SELECT * FROM film_sentiment

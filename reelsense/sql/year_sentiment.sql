-- uses: warehouse_prelude
SELECT * FROM year_sentiment

-- uses: warehouse_prelude
PIVOT (SELECT year, sentiment FROM year_sentiment) ON year USING first(sentiment)

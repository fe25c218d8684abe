-- uses: warehouse_prelude
SELECT * FROM cast_sentiment_normalized

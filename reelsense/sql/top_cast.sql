-- uses: warehouse_prelude
SELECT CAST(row_number() OVER (ORDER BY sentiment DESC, full_name ASC NULLS LAST) AS INTEGER) AS rank,
       full_name, sentiment, normalized_sentiment
FROM cast_sentiment_normalized
QUALIFY rank <= 10

-- uses: warehouse_prelude
SELECT 'top_films' AS section,
       CAST(row_number() OVER (ORDER BY sentiment DESC, title ASC NULLS LAST) AS INTEGER) AS rank,
       title AS label, sentiment, normalized_sentiment AS normalized
FROM film_sentiment_normalized QUALIFY rank <= 10
UNION ALL
SELECT 'worst_films', CAST(row_number() OVER (ORDER BY sentiment ASC, title ASC NULLS LAST) AS INTEGER) AS rank,
       title, sentiment, normalized_sentiment
FROM film_sentiment_normalized QUALIFY rank <= 10
UNION ALL
SELECT 'top_cast', CAST(row_number() OVER (ORDER BY sentiment DESC, full_name ASC NULLS LAST) AS INTEGER) AS rank,
       full_name, sentiment, normalized_sentiment
FROM cast_sentiment_normalized QUALIFY rank <= 10
UNION ALL
SELECT 'years', CAST(row_number() OVER (ORDER BY year) AS INTEGER), CAST(year AS VARCHAR), sentiment,
       CAST(NULL AS DOUBLE)
FROM year_sentiment

-- uses: warehouse_prelude
rules AS (
    SELECT 'dim_dates' AS table_name, 'date_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE date_id IS NULL) AS violations FROM dim_dates
    UNION ALL SELECT 'dim_dates' AS table_name, 'year' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE year IS NULL) AS violations FROM dim_dates
    UNION ALL SELECT 'dim_dates' AS table_name, 'month' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE month IS NULL) AS violations FROM dim_dates
    UNION ALL SELECT 'dim_dates', 'date_id', 'unique_key', CAST(NULL AS INTEGER), coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM dim_dates GROUP BY date_id HAVING count(*) > 1)
    UNION ALL SELECT 'dim_films' AS table_name, 'film_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE film_id IS NULL) AS violations FROM dim_films
    UNION ALL SELECT 'dim_films' AS table_name, 'date_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE date_id IS NULL) AS violations FROM dim_films
    UNION ALL SELECT 'dim_films' AS table_name, 'title' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE title IS NULL) AS violations FROM dim_films
    UNION ALL SELECT 'dim_films', 'film_id', 'max_bytes', 32, count(*) FILTER (WHERE strlen(film_id) > 32) FROM dim_films
    UNION ALL SELECT 'dim_films', 'title', 'max_bytes', 256, count(*) FILTER (WHERE strlen(title) > 256) FROM dim_films
    UNION ALL SELECT 'dim_films', 'film_id', 'unique_key', CAST(NULL AS INTEGER), coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM dim_films GROUP BY film_id HAVING count(*) > 1)
    UNION ALL SELECT 'dim_cast' AS table_name, 'cast_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE cast_id IS NULL) AS violations FROM dim_cast
    UNION ALL SELECT 'dim_cast' AS table_name, 'film_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE film_id IS NULL) AS violations FROM dim_cast
    UNION ALL SELECT 'dim_cast' AS table_name, 'full_name' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE full_name IS NULL) AS violations FROM dim_cast
    UNION ALL SELECT 'dim_cast', 'cast_id', 'max_bytes', 32, count(*) FILTER (WHERE strlen(cast_id) > 32) FROM dim_cast
    UNION ALL SELECT 'dim_cast', 'film_id', 'max_bytes', 32, count(*) FILTER (WHERE strlen(film_id) > 32) FROM dim_cast
    UNION ALL SELECT 'dim_cast', 'full_name', 'max_bytes', 256, count(*) FILTER (WHERE strlen(full_name) > 256) FROM dim_cast
    UNION ALL SELECT 'dim_cast', 'cast_id', 'unique_key', CAST(NULL AS INTEGER), coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM dim_cast GROUP BY cast_id HAVING count(*) > 1)
    UNION ALL SELECT 'dim_reviews' AS table_name, 'review_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE review_id IS NULL) AS violations FROM dim_reviews
    UNION ALL SELECT 'dim_reviews' AS table_name, 'film_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE film_id IS NULL) AS violations FROM dim_reviews
    UNION ALL SELECT 'dim_reviews' AS table_name, 'text' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE text IS NULL) AS violations FROM dim_reviews
    UNION ALL SELECT 'dim_reviews', 'review_id', 'max_bytes', 32, count(*) FILTER (WHERE strlen(review_id) > 32) FROM dim_reviews
    UNION ALL SELECT 'dim_reviews', 'film_id', 'max_bytes', 32, count(*) FILTER (WHERE strlen(film_id) > 32) FROM dim_reviews
    UNION ALL SELECT 'dim_reviews', 'text', 'max_bytes', 40000, count(*) FILTER (WHERE strlen(text) > 40000) FROM dim_reviews
    UNION ALL SELECT 'dim_reviews', 'review_id', 'unique_key', CAST(NULL AS INTEGER), coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM dim_reviews GROUP BY review_id HAVING count(*) > 1)
    UNION ALL SELECT 'fact_film_review_sentiments' AS table_name, 'date_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE date_id IS NULL) AS violations FROM fact_film
    UNION ALL SELECT 'fact_film_review_sentiments' AS table_name, 'film_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE film_id IS NULL) AS violations FROM fact_film
    UNION ALL SELECT 'fact_film_review_sentiments' AS table_name, 'review_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE review_id IS NULL) AS violations FROM fact_film
    UNION ALL SELECT 'fact_film_review_sentiments' AS table_name, 'review_sentiment_class' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE review_sentiment_class IS NULL) AS violations FROM fact_film
    UNION ALL SELECT 'fact_film_review_sentiments', 'film_id', 'max_bytes', 32, count(*) FILTER (WHERE strlen(film_id) > 32) FROM fact_film
    UNION ALL SELECT 'fact_film_review_sentiments', 'review_id', 'max_bytes', 32, count(*) FILTER (WHERE strlen(review_id) > 32) FROM fact_film
    UNION ALL SELECT 'fact_film_review_sentiments', 'date_id,film_id,review_id', 'unique_key', CAST(NULL AS INTEGER), coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM fact_film GROUP BY date_id, film_id, review_id HAVING count(*) > 1)
    UNION ALL SELECT 'fact_cast_review_sentiments' AS table_name, 'date_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE date_id IS NULL) AS violations FROM fact_cast
    UNION ALL SELECT 'fact_cast_review_sentiments' AS table_name, 'cast_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE cast_id IS NULL) AS violations FROM fact_cast
    UNION ALL SELECT 'fact_cast_review_sentiments' AS table_name, 'review_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE review_id IS NULL) AS violations FROM fact_cast
    UNION ALL SELECT 'fact_cast_review_sentiments' AS table_name, 'review_sentiment_class' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE review_sentiment_class IS NULL) AS violations FROM fact_cast
    UNION ALL SELECT 'fact_cast_review_sentiments', 'cast_id', 'max_bytes', 32, count(*) FILTER (WHERE strlen(cast_id) > 32) FROM fact_cast
    UNION ALL SELECT 'fact_cast_review_sentiments', 'review_id', 'max_bytes', 32, count(*) FILTER (WHERE strlen(review_id) > 32) FROM fact_cast
    UNION ALL SELECT 'fact_cast_review_sentiments', 'date_id,cast_id,review_id', 'unique_key', CAST(NULL AS INTEGER), coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM fact_cast GROUP BY date_id, cast_id, review_id HAVING count(*) > 1)
)
SELECT table_name, column_name, rule, limit_bytes, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM rules

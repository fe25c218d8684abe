-- uses: warehouse_prelude
SELECT *, violations = 0 AS passed FROM (
    SELECT 'dim_films' AS table_name, 'date_id' AS column_name, 'dim_dates' AS references_table, count(*) AS violations
    FROM dim_films WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_dates WHERE date_id IS NOT NULL)
    UNION ALL
    SELECT 'dim_cast' AS table_name, 'film_id' AS column_name, 'dim_films' AS references_table, count(*) AS violations
    FROM dim_cast WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM dim_films WHERE film_id IS NOT NULL)
    UNION ALL
    SELECT 'dim_reviews' AS table_name, 'film_id' AS column_name, 'dim_films' AS references_table, count(*) AS violations
    FROM dim_reviews WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM dim_films WHERE film_id IS NOT NULL)
    UNION ALL
    SELECT 'fact_film_review_sentiments' AS table_name, 'date_id' AS column_name, 'dim_dates' AS references_table, count(*) AS violations
    FROM fact_film WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_dates WHERE date_id IS NOT NULL)
    UNION ALL
    SELECT 'fact_film_review_sentiments' AS table_name, 'film_id' AS column_name, 'dim_films' AS references_table, count(*) AS violations
    FROM fact_film WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM dim_films WHERE film_id IS NOT NULL)
    UNION ALL
    SELECT 'fact_film_review_sentiments' AS table_name, 'review_id' AS column_name, 'dim_reviews' AS references_table, count(*) AS violations
    FROM fact_film WHERE review_id IS NOT NULL AND review_id NOT IN (SELECT review_id FROM dim_reviews WHERE review_id IS NOT NULL)
    UNION ALL
    SELECT 'fact_cast_review_sentiments' AS table_name, 'date_id' AS column_name, 'dim_dates' AS references_table, count(*) AS violations
    FROM fact_cast WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_dates WHERE date_id IS NOT NULL)
    UNION ALL
    SELECT 'fact_cast_review_sentiments' AS table_name, 'cast_id' AS column_name, 'dim_cast' AS references_table, count(*) AS violations
    FROM fact_cast WHERE cast_id IS NOT NULL AND cast_id NOT IN (SELECT cast_id FROM dim_cast WHERE cast_id IS NOT NULL)
    UNION ALL
    SELECT 'fact_cast_review_sentiments' AS table_name, 'review_id' AS column_name, 'dim_reviews' AS references_table, count(*) AS violations
    FROM fact_cast WHERE review_id IS NOT NULL AND review_id NOT IN (SELECT review_id FROM dim_reviews WHERE review_id IS NOT NULL)
)

-- uses: warehouse_prelude
SELECT r.film_id,
       CASE WHEN r.film_id IN (SELECT film_id FROM dim_films) THEN 'dated'
            WHEN r.film_id IN (SELECT CAST(id AS VARCHAR) FROM staged_movies) THEN 'undated'
            ELSE 'unknown' END AS film_status,
       count(DISTINCT r.review_id) FILTER (WHERE f.review_id IS NOT NULL) AS with_dated_film,
       count(DISTINCT r.review_id) FILTER (WHERE f.review_id IS NULL) AS without_dated_film
FROM dim_reviews r LEFT JOIN (SELECT DISTINCT review_id FROM fact_film) f ON r.review_id = f.review_id
GROUP BY r.film_id

-- uses: warehouse_prelude
top_names AS (
    SELECT full_name, CAST(row_number() OVER (ORDER BY sentiment DESC, full_name ASC NULLS LAST) AS INTEGER) AS rank
    FROM cast_sentiment QUALIFY rank <= 10
)
SELECT n.rank, n.full_name, d.film_id, d.title, count(DISTINCT r.review_id) AS reviews,
       CAST(sum(CASE WHEN right(r.review_id, 1) IN ('0', '1', '2', '3', '4', '5') THEN -1 ELSE 1 END) AS BIGINT) AS sentiment
FROM dim_cast c JOIN dim_films d ON c.film_id = d.film_id JOIN dim_reviews r ON c.film_id = r.film_id
JOIN dim_cast k ON k.cast_id = c.cast_id JOIN top_names n ON n.full_name IS NOT DISTINCT FROM k.full_name
GROUP BY 1, 2, 3, 4

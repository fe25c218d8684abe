-- uses: warehouse_prelude
SELECT review_id FROM dim_reviews
EXCEPT
SELECT review_id FROM fact_film

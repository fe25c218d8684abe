-- uses: warehouse_prelude
SELECT * FROM fact_film

-- uses: warehouse_prelude
-- Once the whole review table has arrived, the appended fact equals the batch fact row for row.
SELECT * FROM fact_film

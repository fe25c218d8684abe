-- uses: warehouse_prelude
SELECT * FROM fact_cast

-- uses: warehouse_prelude
SELECT * FROM staged_people

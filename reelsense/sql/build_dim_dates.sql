-- uses: warehouse_prelude
SELECT * FROM dim_dates

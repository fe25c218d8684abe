-- uses: text_prelude
SELECT id, CAST(ids AS INTEGER[]) AS ids FROM review_ids

-- uses: text_prelude
SELECT id, CAST(list_concat(list_slice(ids, greatest(len(ids) - 499, 1), len(ids)),
                            list_transform(generate_series(1, 500 - least(len(ids), 500)), lambda i: 0))
                AS INTEGER[]) AS padded
FROM review_ids

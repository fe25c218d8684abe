SELECT row_no, text, CAST(sentiment AS INTEGER) AS sentiment
FROM training_reviews
WHERE text IS NOT NULL AND sentiment IN ('0', '1')

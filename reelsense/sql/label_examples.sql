-- uses: text_prelude
SELECT sentiment, row_no, text FROM corpus
QUALIFY row_number() OVER (PARTITION BY sentiment ORDER BY row_no) <= 3

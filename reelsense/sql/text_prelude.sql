-- Validated corpus, tokenizer and vocabulary (vocab_size 10000) over training_reviews and reviews.
corpus AS (
    SELECT row_no, text, CAST(sentiment AS INTEGER) AS sentiment
    FROM training_reviews WHERE text IS NOT NULL AND sentiment IN ('0', '1')
),
corpus_tokens AS (
    SELECT row_no, sentiment,
           list_filter(string_split(translate(lower(coalesce(text, '')),
                       '!"#$%&()*+,-./:;<=>?@[\]^_`{|}~' || chr(9) || chr(10), repeat(' ', 33)), ' '),
                       lambda x: x <> '') AS tokens
    FROM corpus
),
review_tokens AS MATERIALIZED (
    SELECT row_number() OVER () AS rn, id,
           list_filter(string_split(translate(lower(coalesce(content, '')),
                       '!"#$%&()*+,-./:;<=>?@[\]^_`{|}~' || chr(9) || chr(10), repeat(' ', 33)), ' '),
                       lambda x: x <> '') AS tokens
    FROM reviews
),
word_stats AS (
    SELECT word, count(*) AS occurrences, min([row_no, pos]) AS first_seen
    FROM (SELECT row_no, unnest(tokens) AS word, unnest(generate_series(1, len(tokens))) AS pos
          FROM corpus_tokens)
    GROUP BY word
),
vocabulary AS (
    SELECT word, CAST(row_number() OVER (ORDER BY occurrences DESC, first_seen) + 1 AS INTEGER) AS word_id,
           CAST(occurrences AS BIGINT) AS occurrences
    FROM word_stats
    QUALIFY word_id <= 9999
),
review_ids AS (
    SELECT t.rn, t.id, coalesce(e.ids, []) AS ids
    FROM review_tokens t
    LEFT JOIN (SELECT rn, list(coalesce(v.word_id, 1) ORDER BY pos) AS ids
               FROM (SELECT rn, unnest(tokens) AS word, unnest(generate_series(1, len(tokens))) AS pos
                     FROM review_tokens) x
               LEFT JOIN vocabulary v USING (word)
               GROUP BY rn) e USING (rn)
),
corpus_ids AS (
    SELECT t.row_no, t.sentiment, coalesce(e.ids, []) AS ids
    FROM corpus_tokens t
    LEFT JOIN (SELECT row_no, list(coalesce(v.word_id, 1) ORDER BY pos) AS ids
               FROM (SELECT row_no, unnest(tokens) AS word, unnest(generate_series(1, len(tokens))) AS pos
                     FROM corpus_tokens) x
               LEFT JOIN vocabulary v USING (word)
               GROUP BY row_no) e USING (row_no)
)

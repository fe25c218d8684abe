-- uses: text_prelude
SELECT word, word_id, occurrences FROM vocabulary
UNION ALL
SELECT '<oov>', 1, CAST(NULL AS BIGINT)

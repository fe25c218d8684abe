-- uses: text_prelude
SELECT id, tokens FROM review_tokens

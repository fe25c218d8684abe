SELECT author, content, id, url, CAST(movie_id AS BIGINT) AS movie_id FROM reviews

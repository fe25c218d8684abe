-- uses: warehouse_prelude
rows AS (
    SELECT CAST(m.id AS VARCHAR) AS film_id,
           CASE WHEN regexp_full_match(m.genre_ids, '\s*\[\s*-?\d+\s*(,\s*-?\d+\s*)*\]\s*')
                THEN list_distinct(CAST(regexp_extract_all(m.genre_ids, '-?\d+') AS BIGINT[])) ELSE [NULL] END AS genres,
           CASE WHEN right(r.id, 1) IN ('0', '1', '2', '3', '4', '5') THEN -1 ELSE 1 END AS class
    FROM movies m JOIN reviews r ON r.movie_id = m.id
    WHERE NOT regexp_full_match(m.release_date, '\s*')
)
SELECT genre_id, count(DISTINCT film_id) AS films, count(*) AS reviews, CAST(sum(class) AS BIGINT) AS sentiment,
       sum(class) / count(*) AS mean_sentiment
FROM (SELECT film_id, class, unnest(genres) AS genre_id FROM rows)
GROUP BY genre_id

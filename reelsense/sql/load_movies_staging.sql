SELECT id, video, vote_count, vote_average, title,
       CASE WHEN release_date IS NULL OR regexp_full_match(release_date, '\s*') THEN NULL
            ELSE CAST(strptime(release_date, '%Y-%m-%d') AS TIMESTAMP) END AS release_date,
       original_language, original_title, genre_ids, backdrop_path, adult, overview, poster_path,
       popularity, id_imdb
FROM movies

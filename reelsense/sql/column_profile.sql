-- Exact per-column counts of the raw tables, as stored.
SELECT 'movies' AS table_name, 'id' AS column_name, count(*) AS rows, count("id") AS non_null, count(DISTINCT "id") AS distinct_values FROM movies
UNION ALL
SELECT 'movies' AS table_name, 'video' AS column_name, count(*) AS rows, count("video") AS non_null, count(DISTINCT "video") AS distinct_values FROM movies
UNION ALL
SELECT 'movies' AS table_name, 'vote_count' AS column_name, count(*) AS rows, count("vote_count") AS non_null, count(DISTINCT "vote_count") AS distinct_values FROM movies
UNION ALL
SELECT 'movies' AS table_name, 'vote_average' AS column_name, count(*) AS rows, count("vote_average") AS non_null, count(DISTINCT "vote_average") AS distinct_values FROM movies
UNION ALL
SELECT 'movies' AS table_name, 'title' AS column_name, count(*) AS rows, count("title") AS non_null, count(DISTINCT "title") AS distinct_values FROM movies
UNION ALL
SELECT 'movies' AS table_name, 'release_date' AS column_name, count(*) AS rows, count("release_date") AS non_null, count(DISTINCT "release_date") AS distinct_values FROM movies
UNION ALL
SELECT 'movies' AS table_name, 'original_language' AS column_name, count(*) AS rows, count("original_language") AS non_null, count(DISTINCT "original_language") AS distinct_values FROM movies
UNION ALL
SELECT 'movies' AS table_name, 'original_title' AS column_name, count(*) AS rows, count("original_title") AS non_null, count(DISTINCT "original_title") AS distinct_values FROM movies
UNION ALL
SELECT 'movies' AS table_name, 'genre_ids' AS column_name, count(*) AS rows, count("genre_ids") AS non_null, count(DISTINCT "genre_ids") AS distinct_values FROM movies
UNION ALL
SELECT 'movies' AS table_name, 'backdrop_path' AS column_name, count(*) AS rows, count("backdrop_path") AS non_null, count(DISTINCT "backdrop_path") AS distinct_values FROM movies
UNION ALL
SELECT 'movies' AS table_name, 'adult' AS column_name, count(*) AS rows, count("adult") AS non_null, count(DISTINCT "adult") AS distinct_values FROM movies
UNION ALL
SELECT 'movies' AS table_name, 'overview' AS column_name, count(*) AS rows, count("overview") AS non_null, count(DISTINCT "overview") AS distinct_values FROM movies
UNION ALL
SELECT 'movies' AS table_name, 'poster_path' AS column_name, count(*) AS rows, count("poster_path") AS non_null, count(DISTINCT "poster_path") AS distinct_values FROM movies
UNION ALL
SELECT 'movies' AS table_name, 'popularity' AS column_name, count(*) AS rows, count("popularity") AS non_null, count(DISTINCT "popularity") AS distinct_values FROM movies
UNION ALL
SELECT 'movies' AS table_name, 'id_imdb' AS column_name, count(*) AS rows, count("id_imdb") AS non_null, count(DISTINCT "id_imdb") AS distinct_values FROM movies
UNION ALL
SELECT 'reviews' AS table_name, 'id' AS column_name, count(*) AS rows, count("id") AS non_null, count(DISTINCT "id") AS distinct_values FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'author' AS column_name, count(*) AS rows, count("author") AS non_null, count(DISTINCT "author") AS distinct_values FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'content' AS column_name, count(*) AS rows, count("content") AS non_null, count(DISTINCT "content") AS distinct_values FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'url' AS column_name, count(*) AS rows, count("url") AS non_null, count(DISTINCT "url") AS distinct_values FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'movie_id' AS column_name, count(*) AS rows, count("movie_id") AS non_null, count(DISTINCT "movie_id") AS distinct_values FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'created_at' AS column_name, count(*) AS rows, count("created_at") AS non_null, count(DISTINCT "created_at") AS distinct_values FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'updated_at' AS column_name, count(*) AS rows, count("updated_at") AS non_null, count(DISTINCT "updated_at") AS distinct_values FROM reviews
UNION ALL
SELECT 'credits' AS table_name, 'tconst' AS column_name, count(*) AS rows, count("tconst") AS non_null, count(DISTINCT "tconst") AS distinct_values FROM credits
UNION ALL
SELECT 'credits' AS table_name, 'ordering' AS column_name, count(*) AS rows, count("ordering") AS non_null, count(DISTINCT "ordering") AS distinct_values FROM credits
UNION ALL
SELECT 'credits' AS table_name, 'nconst' AS column_name, count(*) AS rows, count("nconst") AS non_null, count(DISTINCT "nconst") AS distinct_values FROM credits
UNION ALL
SELECT 'credits' AS table_name, 'category' AS column_name, count(*) AS rows, count("category") AS non_null, count(DISTINCT "category") AS distinct_values FROM credits
UNION ALL
SELECT 'credits' AS table_name, 'job' AS column_name, count(*) AS rows, count("job") AS non_null, count(DISTINCT "job") AS distinct_values FROM credits
UNION ALL
SELECT 'credits' AS table_name, 'characters' AS column_name, count(*) AS rows, count("characters") AS non_null, count(DISTINCT "characters") AS distinct_values FROM credits
UNION ALL
SELECT 'people' AS table_name, 'nconst' AS column_name, count(*) AS rows, count("nconst") AS non_null, count(DISTINCT "nconst") AS distinct_values FROM people
UNION ALL
SELECT 'people' AS table_name, 'primaryname' AS column_name, count(*) AS rows, count("primaryname") AS non_null, count(DISTINCT "primaryname") AS distinct_values FROM people
UNION ALL
SELECT 'people' AS table_name, 'birthyear' AS column_name, count(*) AS rows, count("birthyear") AS non_null, count(DISTINCT "birthyear") AS distinct_values FROM people
UNION ALL
SELECT 'people' AS table_name, 'deathyear' AS column_name, count(*) AS rows, count("deathyear") AS non_null, count(DISTINCT "deathyear") AS distinct_values FROM people
UNION ALL
SELECT 'people' AS table_name, 'primaryprofession' AS column_name, count(*) AS rows, count("primaryprofession") AS non_null, count(DISTINCT "primaryprofession") AS distinct_values FROM people
UNION ALL
SELECT 'people' AS table_name, 'knownfortitles' AS column_name, count(*) AS rows, count("knownfortitles") AS non_null, count(DISTINCT "knownfortitles") AS distinct_values FROM people
UNION ALL
SELECT 'training_reviews' AS table_name, 'row_no' AS column_name, count(*) AS rows, count("row_no") AS non_null, count(DISTINCT "row_no") AS distinct_values FROM training_reviews
UNION ALL
SELECT 'training_reviews' AS table_name, 'text' AS column_name, count(*) AS rows, count("text") AS non_null, count(DISTINCT "text") AS distinct_values FROM training_reviews
UNION ALL
SELECT 'training_reviews' AS table_name, 'sentiment' AS column_name, count(*) AS rows, count("sentiment") AS non_null, count(DISTINCT "sentiment") AS distinct_values FROM training_reviews

-- uses: warehouse_prelude
SELECT 'movies' AS table_name, 'title' AS column_name, CAST(256 AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE octet_length(encode(title)) > 256) AS violations, CAST(max(octet_length(encode(title))) AS INTEGER) AS longest_bytes, count(*) FILTER (WHERE octet_length(encode(title)) > 256) = 0 AS passed FROM movies
UNION ALL
SELECT 'movies' AS table_name, 'original_language' AS column_name, CAST(10 AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE octet_length(encode(original_language)) > 10) AS violations, CAST(max(octet_length(encode(original_language))) AS INTEGER) AS longest_bytes, count(*) FILTER (WHERE octet_length(encode(original_language)) > 10) = 0 AS passed FROM movies
UNION ALL
SELECT 'movies' AS table_name, 'original_title' AS column_name, CAST(256 AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE octet_length(encode(original_title)) > 256) AS violations, CAST(max(octet_length(encode(original_title))) AS INTEGER) AS longest_bytes, count(*) FILTER (WHERE octet_length(encode(original_title)) > 256) = 0 AS passed FROM movies
UNION ALL
SELECT 'movies' AS table_name, 'genre_ids' AS column_name, CAST(1024 AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE octet_length(encode(genre_ids)) > 1024) AS violations, CAST(max(octet_length(encode(genre_ids))) AS INTEGER) AS longest_bytes, count(*) FILTER (WHERE octet_length(encode(genre_ids)) > 1024) = 0 AS passed FROM movies
UNION ALL
SELECT 'movies' AS table_name, 'backdrop_path' AS column_name, CAST(1024 AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE octet_length(encode(backdrop_path)) > 1024) AS violations, CAST(max(octet_length(encode(backdrop_path))) AS INTEGER) AS longest_bytes, count(*) FILTER (WHERE octet_length(encode(backdrop_path)) > 1024) = 0 AS passed FROM movies
UNION ALL
SELECT 'movies' AS table_name, 'overview' AS column_name, CAST(10000 AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE octet_length(encode(overview)) > 10000) AS violations, CAST(max(octet_length(encode(overview))) AS INTEGER) AS longest_bytes, count(*) FILTER (WHERE octet_length(encode(overview)) > 10000) = 0 AS passed FROM movies
UNION ALL
SELECT 'movies' AS table_name, 'poster_path' AS column_name, CAST(1024 AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE octet_length(encode(poster_path)) > 1024) AS violations, CAST(max(octet_length(encode(poster_path))) AS INTEGER) AS longest_bytes, count(*) FILTER (WHERE octet_length(encode(poster_path)) > 1024) = 0 AS passed FROM movies
UNION ALL
SELECT 'movies' AS table_name, 'id_imdb' AS column_name, CAST(32 AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE octet_length(encode(id_imdb)) > 32) AS violations, CAST(max(octet_length(encode(id_imdb))) AS INTEGER) AS longest_bytes, count(*) FILTER (WHERE octet_length(encode(id_imdb)) > 32) = 0 AS passed FROM movies
UNION ALL
SELECT 'reviews' AS table_name, 'author' AS column_name, CAST(256 AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE octet_length(encode(author)) > 256) AS violations, CAST(max(octet_length(encode(author))) AS INTEGER) AS longest_bytes, count(*) FILTER (WHERE octet_length(encode(author)) > 256) = 0 AS passed FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'content' AS column_name, CAST(40000 AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE octet_length(encode(content)) > 40000) AS violations, CAST(max(octet_length(encode(content))) AS INTEGER) AS longest_bytes, count(*) FILTER (WHERE octet_length(encode(content)) > 40000) = 0 AS passed FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'id' AS column_name, CAST(40 AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE octet_length(encode(id)) > 40) AS violations, CAST(max(octet_length(encode(id))) AS INTEGER) AS longest_bytes, count(*) FILTER (WHERE octet_length(encode(id)) > 40) = 0 AS passed FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'url' AS column_name, CAST(256 AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE octet_length(encode(url)) > 256) AS violations, CAST(max(octet_length(encode(url))) AS INTEGER) AS longest_bytes, count(*) FILTER (WHERE octet_length(encode(url)) > 256) = 0 AS passed FROM reviews
UNION ALL
SELECT 'credits' AS table_name, 'tconst' AS column_name, CAST(40 AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE octet_length(encode(tconst)) > 40) AS violations, CAST(max(octet_length(encode(tconst))) AS INTEGER) AS longest_bytes, count(*) FILTER (WHERE octet_length(encode(tconst)) > 40) = 0 AS passed FROM staged_credits
UNION ALL
SELECT 'credits' AS table_name, 'ordering' AS column_name, CAST(10 AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE octet_length(encode(ordering)) > 10) AS violations, CAST(max(octet_length(encode(ordering))) AS INTEGER) AS longest_bytes, count(*) FILTER (WHERE octet_length(encode(ordering)) > 10) = 0 AS passed FROM staged_credits
UNION ALL
SELECT 'credits' AS table_name, 'nconst' AS column_name, CAST(40 AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE octet_length(encode(nconst)) > 40) AS violations, CAST(max(octet_length(encode(nconst))) AS INTEGER) AS longest_bytes, count(*) FILTER (WHERE octet_length(encode(nconst)) > 40) = 0 AS passed FROM staged_credits
UNION ALL
SELECT 'credits' AS table_name, 'category' AS column_name, CAST(256 AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE octet_length(encode(category)) > 256) AS violations, CAST(max(octet_length(encode(category))) AS INTEGER) AS longest_bytes, count(*) FILTER (WHERE octet_length(encode(category)) > 256) = 0 AS passed FROM staged_credits
UNION ALL
SELECT 'credits' AS table_name, 'job' AS column_name, CAST(1024 AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE octet_length(encode(job)) > 1024) AS violations, CAST(max(octet_length(encode(job))) AS INTEGER) AS longest_bytes, count(*) FILTER (WHERE octet_length(encode(job)) > 1024) = 0 AS passed FROM staged_credits
UNION ALL
SELECT 'credits' AS table_name, 'characters' AS column_name, CAST(1024 AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE octet_length(encode(characters)) > 1024) AS violations, CAST(max(octet_length(encode(characters))) AS INTEGER) AS longest_bytes, count(*) FILTER (WHERE octet_length(encode(characters)) > 1024) = 0 AS passed FROM staged_credits
UNION ALL
SELECT 'people' AS table_name, 'nconst' AS column_name, CAST(40 AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE octet_length(encode(nconst)) > 40) AS violations, CAST(max(octet_length(encode(nconst))) AS INTEGER) AS longest_bytes, count(*) FILTER (WHERE octet_length(encode(nconst)) > 40) = 0 AS passed FROM staged_people
UNION ALL
SELECT 'people' AS table_name, 'primaryname' AS column_name, CAST(256 AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE octet_length(encode(primaryname)) > 256) AS violations, CAST(max(octet_length(encode(primaryname))) AS INTEGER) AS longest_bytes, count(*) FILTER (WHERE octet_length(encode(primaryname)) > 256) = 0 AS passed FROM staged_people
UNION ALL
SELECT 'people' AS table_name, 'birthyear' AS column_name, CAST(10 AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE octet_length(encode(birthyear)) > 10) AS violations, CAST(max(octet_length(encode(birthyear))) AS INTEGER) AS longest_bytes, count(*) FILTER (WHERE octet_length(encode(birthyear)) > 10) = 0 AS passed FROM staged_people
UNION ALL
SELECT 'people' AS table_name, 'deathyear' AS column_name, CAST(10 AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE octet_length(encode(deathyear)) > 10) AS violations, CAST(max(octet_length(encode(deathyear))) AS INTEGER) AS longest_bytes, count(*) FILTER (WHERE octet_length(encode(deathyear)) > 10) = 0 AS passed FROM staged_people
UNION ALL
SELECT 'people' AS table_name, 'primaryprofession' AS column_name, CAST(256 AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE octet_length(encode(primaryprofession)) > 256) AS violations, CAST(max(octet_length(encode(primaryprofession))) AS INTEGER) AS longest_bytes, count(*) FILTER (WHERE octet_length(encode(primaryprofession)) > 256) = 0 AS passed FROM staged_people
UNION ALL
SELECT 'people' AS table_name, 'knownfortitles' AS column_name, CAST(256 AS INTEGER) AS limit_bytes, count(*) FILTER (WHERE octet_length(encode(knownfortitles)) > 256) AS violations, CAST(max(octet_length(encode(knownfortitles))) AS INTEGER) AS longest_bytes, count(*) FILTER (WHERE octet_length(encode(knownfortitles)) > 256) = 0 AS passed FROM staged_people

-- Staging, dimensions and facts with stand-in classes, over the raw tables
-- movies, reviews, credits and people.
staged_movies AS (
    SELECT id, title, id_imdb,
           CASE WHEN release_date IS NULL OR regexp_full_match(release_date, '\s*') THEN NULL
                ELSE CAST(strptime(release_date, '%Y-%m-%d') AS TIMESTAMP) END AS release_date
    FROM movies
),
staged_reviews AS (
    SELECT author, content, id, url, movie_id FROM reviews
),
staged_credits AS (
    SELECT NULLIF(NULLIF(tconst, '\N'), '') AS tconst, NULLIF(NULLIF(ordering, '\N'), '') AS ordering,
           NULLIF(NULLIF(nconst, '\N'), '') AS nconst, NULLIF(NULLIF(category, '\N'), '') AS category,
           NULLIF(NULLIF(job, '\N'), '') AS job, NULLIF(NULLIF(characters, '\N'), '') AS characters
    FROM credits
    WHERE NOT coalesce(tconst = 'tconst' AND ordering = 'ordering' AND nconst = 'nconst'
                       AND category = 'category' AND job = 'job' AND characters = 'characters', false)
),
staged_people AS (
    SELECT NULLIF(NULLIF(nconst, '\N'), '') AS nconst, NULLIF(NULLIF(primaryname, '\N'), '') AS primaryname,
           NULLIF(NULLIF(birthyear, '\N'), '') AS birthyear, NULLIF(NULLIF(deathyear, '\N'), '') AS deathyear,
           NULLIF(NULLIF(primaryprofession, '\N'), '') AS primaryprofession,
           NULLIF(NULLIF(knownfortitles, '\N'), '') AS knownfortitles
    FROM people
    WHERE NOT coalesce(nconst = 'nconst' AND primaryname = 'primaryname' AND birthyear = 'birthyear'
                       AND deathyear = 'deathyear' AND primaryprofession = 'primaryprofession'
                       AND knownfortitles = 'knownfortitles', false)
),
dim_dates AS (
    SELECT date_id, CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month,
           CAST(day(date_id) AS INTEGER) AS day
    FROM (SELECT DISTINCT release_date AS date_id FROM staged_movies WHERE release_date IS NOT NULL)
),
dim_films AS (
    SELECT CAST(id AS VARCHAR) AS film_id, release_date AS date_id, title
    FROM staged_movies WHERE release_date IS NOT NULL
),
dim_cast AS (
    SELECT c.nconst AS cast_id, CAST(m.id AS VARCHAR) AS film_id, p.primaryname AS full_name
    FROM staged_credits c
    JOIN staged_people p ON c.nconst = p.nconst
    JOIN staged_movies m ON m.id_imdb = c.tconst
    WHERE m.release_date IS NOT NULL AND c.category IN ('actor', 'actress')
),
dim_reviews AS (
    SELECT id AS review_id, CAST(movie_id AS VARCHAR) AS film_id, content AS text FROM staged_reviews
),
fact_film AS (
    SELECT f.date_id, f.film_id, r.review_id,
           CAST(CASE WHEN right(r.review_id, 1) IN ('0', '1', '2', '3', '4', '5') THEN -1 ELSE 1 END
                AS INTEGER) AS review_sentiment_class
    FROM dim_films f JOIN dim_reviews r ON f.film_id = r.film_id
),
fact_cast AS (
    SELECT f.date_id, c.cast_id, r.review_id,
           CAST(CASE WHEN right(r.review_id, 1) IN ('0', '1', '2', '3', '4', '5') THEN -1 ELSE 1 END
                AS INTEGER) AS review_sentiment_class
    FROM dim_cast c JOIN dim_films f ON c.film_id = f.film_id JOIN dim_reviews r ON c.film_id = r.film_id
),
film_sentiment AS (
    SELECT d.title, CAST(sum(f.review_sentiment_class) AS BIGINT) AS sentiment
    FROM fact_film f JOIN dim_films d ON f.film_id = d.film_id
    GROUP BY d.title
),
film_sentiment_normalized AS (
    SELECT title, sentiment,
           CASE WHEN m <> 0 THEN CAST(printf('%.2f', 2.5 + 2.5 * CAST(sentiment AS DOUBLE) / CAST(m AS DOUBLE)) AS DOUBLE)
                ELSE 0.0 END AS normalized_sentiment
    FROM film_sentiment, (SELECT max(sentiment) AS m FROM film_sentiment)
),
cast_sentiment AS (
    SELECT c.full_name, CAST(sum(f.review_sentiment_class) AS BIGINT) AS sentiment
    FROM fact_cast f JOIN dim_cast c ON f.cast_id = c.cast_id
    GROUP BY c.full_name
),
cast_sentiment_normalized AS (
    SELECT full_name, sentiment,
           CASE WHEN m <> 0 THEN CAST(printf('%.2f', 2.5 + 2.5 * CAST(sentiment AS DOUBLE) / CAST(m AS DOUBLE)) AS DOUBLE)
                ELSE 0.0 END AS normalized_sentiment
    FROM cast_sentiment, (SELECT max(sentiment) AS m FROM cast_sentiment)
),
year_sentiment AS (
    SELECT d.year, CAST(sum(f.review_sentiment_class) AS BIGINT) AS sentiment
    FROM fact_film f JOIN dim_dates d ON f.date_id = d.date_id
    GROUP BY d.year
)
